"""Payment-risk analytics on Apache Spark: from landing files to reversal-rate reports."""

__version__ = "0.2.0"
