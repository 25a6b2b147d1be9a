"""Clean payment transactions with any schema, score them for anomalies and build reports using Spark."""

__version__ = "0.1.0"
