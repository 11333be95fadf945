"""Utilities for exact sorts, joins and statistics on heavily skewed data."""
