"""Customer-retention analytics on Apache Spark: churn prediction and recommended actions."""

__version__ = "0.1.0"
