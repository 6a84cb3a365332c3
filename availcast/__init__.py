"""Pre-sales analytics for a publisher's advertising inventory, on Apache Spark."""

__version__ = "0.1.0"
