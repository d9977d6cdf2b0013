"""Schemas for the feed and for every warehouse table."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, in order."""
    return StructType([field for struct in schemas for field in struct])


class FeedField(NamedTuple):
    """A feed field: its name in JSON and CSV files, its column name and its data type."""

    name: str
    column: str
    kind: DataType


# The fields that the source system exports, in file order.
EXPORT_FIELDS = (
    FeedField("TransactionID", "transaction_id", TEXT),
    FeedField("AccountID", "account_id", TEXT),
    FeedField("TransactionAmount", "transaction_amount", DOUBLE),
    FeedField("TransactionDate", "transaction_date", TEXT),
    FeedField("TransactionType", "transaction_type", TEXT),
    FeedField("TransactionDuration", "transaction_duration", INT),
    FeedField("AccountBalance", "account_balance", DOUBLE),
    FeedField("Channel", "channel", TEXT),
    FeedField("Location", "location", TEXT),
    FeedField("DeviceID", "device_id", TEXT),
    FeedField("IP Address", "ip_address", TEXT),
    FeedField("MerchantID", "merchant_id", TEXT),
    FeedField("CustomerAge", "customer_age", INT),
    FeedField("CustomerOccupation", "customer_occupation", TEXT),
    FeedField("LoginAttempts", "login_attempts", INT),
)
# The metadata fields added to each record when an export is split into batches.
METADATA_FIELDS = (
    FeedField("source", "source", TEXT),
    FeedField("ingested_at", "ingested_at", TEXT),
    FeedField("batch_id", "batch_id", TEXT),
)
FEED_FIELDS = EXPORT_FIELDS + METADATA_FIELDS
NUMERIC_FIELDS = tuple(field for field in FEED_FIELDS if field.kind != TEXT)

COLUMN_TO_FEED_NAME = {field.column: field.name for field in FEED_FIELDS}
NUMERIC_COLUMNS = [field.column for field in NUMERIC_FIELDS]
CATEGORY_COLUMNS = [
    "transaction_type",
    "channel",
    "location",
    "merchant_id",
    "customer_occupation",
]
MEASURE_COLUMNS = [
    "transaction_amount",
    "transaction_duration",
    "account_balance",
    "login_attempts",
]

# Fill value for missing categories from silver onwards. Missing numbers are filled with 0.
UNKNOWN = "Unknown"

BRONZE = schema(**{field.column: field.kind for field in FEED_FIELDS})
BRONZE_WITH_FILE_NAME = concat_schemas(schema(file_name=TEXT), BRONZE)
SILVER = schema(
    transaction_id=TEXT,
    account_id=TEXT,
    transaction_amount=DOUBLE,
    transaction_date=TIMESTAMP_NTZ,
    transaction_type=TEXT,
    transaction_duration=INT,
    account_balance=DOUBLE,
    channel=TEXT,
    location=TEXT,
    merchant_id=TEXT,
    customer_age=INT,
    customer_occupation=TEXT,
    login_attempts=INT,
)
FACT = schema(
    transaction_id=TEXT,
    customer_key=TEXT,
    transaction_type_key=TEXT,
    date_key=INT,
    location_key=TEXT,
    junk_key=TEXT,
    transaction_amount=DOUBLE,
    transaction_duration=INT,
    account_balance=DOUBLE,
    login_attempts=INT,
)
DIM_DATE = schema(
    date_key=INT,
    date=DATE,
    year=INT,
    month=INT,
    day=INT,
    day_name=TEXT,
    day_of_week=INT,
    week_of_year=INT,
    quarter=INT,
    is_weekend=BOOLEAN,
)
DIM_CUSTOMER = schema(
    customer_key=TEXT, account_id=TEXT, customer_age=INT, customer_occupation=TEXT
)
DIM_LOCATION = schema(location_key=TEXT, location=TEXT)
DIM_TRANSACTION_TYPE = schema(transaction_type_key=TEXT, transaction_type=TEXT)
DIM_JUNK = schema(junk_key=TEXT, channel=TEXT, merchant_id=TEXT)

TEXT_LINES = schema(line_id=LONG, file_name=TEXT, line_text=TEXT)
BATCH_RUNS = schema(
    run_id=LONG, logical_date=TIMESTAMP_NTZ, run_type=TEXT, run_state=TEXT
)

TABLE_SCHEMAS = {
    "export_lines": TEXT_LINES,
    "landing_lines": TEXT_LINES,
    "bronze_transactions": BRONZE,
    "silver_history": SILVER,
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_location": DIM_LOCATION,
    "dim_transaction_type": DIM_TRANSACTION_TYPE,
    "dim_junk": DIM_JUNK,
    "fact_transactions": FACT,
    "fact_staged": FACT,
    "fact_published": FACT,
    "batch_runs": BATCH_RUNS,
}
