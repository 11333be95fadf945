"""Analyses implemented as DataFrame transformations. Monetary values stay decimal throughout."""
