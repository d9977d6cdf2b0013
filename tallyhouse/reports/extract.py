"""Denormalized extract of the star schema for import into dashboards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_dimension
from tallyhouse.plans.dimensions import read_dimensions
from tallyhouse.plans.star import DIMENSIONS, calendar
from tallyhouse.schemas import MEASURE_COLUMNS
from tallyhouse.sources.scratch import create_work_folder
from tallyhouse.sources.snapshot import read_table
from tallyhouse.sources.tables import Table


def flatten(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Join each fact row to its five dimensions. Unmatched keys get null attributes.

    Customer attributes are selected instead of the natural key, so account IDs are not exported.
    """
    joined, dimension_cols = fact, []
    for dimension in DIMENSIONS:
        lookup_cols = dimension.attributes or dimension.natural_key
        joined = lookup_dimension(
            joined, dimensions[dimension.name], [dimension.key], lookup_cols
        )
        dimension_cols += lookup_cols
    date_cols = ["date", "day_name", "is_weekend"]
    return joined.join(
        F.broadcast(calendar(fact.sparkSession)), "date_key", "left"
    ).select(
        "transaction_id", *date_cols, "customer_key", *dimension_cols, *MEASURE_COLUMNS
    )


def star_flat_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published star schema as one denormalized table and return it.

    The table has exactly one row per fact row, so dashboard tools need no joins.
    """
    flattened = flatten(
        read_table(spark, data_dir, "fact_published"), read_dimensions(spark, data_dir)
    )
    extract = Table(create_work_folder(spark, "flat-extract"), flattened.schema)
    extract.replace(flattened)
    return extract.read()
