"""Column expressions for monetary amounts and error-tolerant number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def is_finite(column: str) -> Column:
    """Check that a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(column) < float("inf")


def finite_or_zero(column: str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(is_finite(column), F.col(column)).otherwise(0.0)


def total_amount() -> Column:
    """Sum the transaction amounts in a group, treating non-finite values as 0."""
    return F.sum(finite_or_zero("transaction_amount"))


def round_to_cents(amount: Column) -> Column:
    """Round an amount to the nearest cent."""
    return F.round(amount, 2)


def signed_log(value: Column) -> Column:
    """Compute ``sign(x) * ln(1 + |x|)`` to compress long-tailed amounts and counts."""
    return F.signum(value) * F.log1p(F.abs(value))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double. A plain cast would also accept 'NaN' or '1d'."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_exact_int(number: Column) -> Column:
    """Cast a double to int, or null if it has a fractional part or overflows 32 bits."""
    truncated = number.try_cast("int")
    return F.when(truncated == number, truncated)
