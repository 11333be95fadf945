"""Customer analytics for retail invoice logs, on Apache Spark."""
