"""Weather and air-quality warehouse jobs for Apache Spark."""

__version__ = "0.1.0"
