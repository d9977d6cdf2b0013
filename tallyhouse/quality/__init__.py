"""Data quality checks on incoming and stored data, for issues that cleaning would mask."""
