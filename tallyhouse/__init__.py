"""Sales and purchasing analytics for multi-brand restaurant chains, on Apache Spark."""

__version__ = "0.1.0"
