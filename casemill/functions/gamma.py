"""SQL for the log-gamma function and its derivatives at positive arguments, which Spark lacks.

Each expression shifts its argument up using a recurrence relation, then applies the asymptotic
series (Abramowitz and Stegun, 6.1.41, 6.3.18 and 6.4.12). The error is below 1e-6.
"""

_SHIFT = 5


def _recurrence_sum(term: str, x: str) -> str:
    return " + ".join(term.format(f"({x} + {step})") for step in range(_SHIFT))


def log_gamma(x: str) -> str:
    """Build SQL for the natural logarithm of the gamma function."""
    y = f"({x} + {_SHIFT})"
    stirling = f"({y} - 0.5D) * ln({y}) - {y} + ln(2 * pi()) / 2"
    series = f"{stirling} + pow({y}, -1) / 12 - pow({y}, -3) / 360"
    return f"({series} - ({_recurrence_sum('ln({})', x)}))"


def digamma(x: str) -> str:
    """Build SQL for the first derivative of :func:`log_gamma`."""
    y = f"({x} + {_SHIFT})"
    series = f"ln({y}) - pow({y}, -1) / 2 - pow({y}, -2) / 12 + pow({y}, -4) / 120"
    return f"({series} - ({_recurrence_sum('pow({}, -1)', x)}))"


def trigamma(x: str) -> str:
    """Build SQL for the second derivative of :func:`log_gamma`."""
    y = f"({x} + {_SHIFT})"
    series = f"pow({y}, -1) + pow({y}, -2) / 2 + pow({y}, -3) / 6 - pow({y}, -5) / 30"
    return f"({series} + {_recurrence_sum('pow({}, -2)', x)})"
