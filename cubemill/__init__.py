"""Load, validate and model statistical time-series cubes with Apache Spark."""

__version__ = "0.2.0"
