"""A bank-transaction warehouse on Spark: daily loads, a star schema, quality checks and reports."""

__version__ = "0.1.0"
