"""Union tables with different schemas into one DataFrame."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, adding ``table_name`` and filling missing columns with null."""
    tagged = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
