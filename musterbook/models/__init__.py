"""Deterministic statistical models of attendance, fitted on aggregated data."""
