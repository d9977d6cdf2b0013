"""Fraud indicators and transaction integrity checks, within and across accounts."""
