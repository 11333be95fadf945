"""Multi-step jobs that read and write persisted tables."""
