"""Analytics on the star schema. Results describe reporting patterns, not causation."""
