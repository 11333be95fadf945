"""Input readers and output storage helpers."""
