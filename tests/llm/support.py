"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key row id count score fingerprint lines covered kept group host tree slice tokens ids "
    "verdict toxic item_id n_words _salt _position"
).split() + ["odd.name"]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, plus conflicting columns."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def prose(seed: int, n_words: int) -> str:
    """Generate a random word sequence that is very likely unique to ``seed``."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]
