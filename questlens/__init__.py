"""Game telemetry analytics on Apache Spark: streaming jobs, tables, reports and models."""

__version__ = "0.1.0"
