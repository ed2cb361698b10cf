"""Reusable DataFrame transformations for the loads and analyses."""
