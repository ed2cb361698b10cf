"""Spark jobs that transform nested drug adverse-event reports into a star schema and analyse it."""

__version__ = "0.1.0"
