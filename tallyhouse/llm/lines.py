"""Corpus-wide deduplication of consecutive lines, using only Spark SQL functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    WHITESPACE,
    document_key,
    let,
    index_array,
    read_corpus_table,
)

WINDOW_LINES = 3


def find_repeated_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Deduplicate windows of ``window_size`` consecutive lines, keeping the first occurrence.

    For each row, returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and the
    merged ranges of ``removed`` lines (zero-based, end-exclusive).

    Windows overlap and are computed on the original text. Occurrences are ordered by ID (nulls
    last), then by position; rows that share an ID are ordered by a hash of their text. A line is
    removed if any duplicate window covers it. Lines are trimmed before comparison. Blank lines do
    not count toward a window and are removed only when they fall inside a duplicate one.

    Null text stays null and has zero lines. Text shorter than the window is unchanged, and long
    text is not truncated. Rows with the same ID and text are treated as one document and get the
    same result. Other columns are ignored. Empty input produces empty output.
    """
    covered = F.col("covered")
    next_indices = F.transform(covered, lambda i: i + 1)
    ranges = F.arrays_zip(
        F.array_except(covered, next_indices), F.array_except(next_indices, covered)
    )
    return _strip_repeated_lines(docs.select("doc_id", "text"), window_size).select(
        "row.doc_id",
        "text",
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.size(covered).cast("long").alias("n_removed"),
        ranges.cast("array<struct<start:long,end:long>>").alias("removed"),
    )


def drop_repeated_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Deduplicate ``text`` as in ``find_repeated_lines``, preserving all other columns.

    A row is dropped if lines were removed from it and only whitespace remains.
    """
    should_keep = (F.size("covered") == 0) | (_trim_line(F.col("text")) != "")
    # Use explode to block predicate pushdown: a plain filter would be pushed below the projections
    # it depends on and re-evaluate them for every line.
    filtered_df = (
        _strip_repeated_lines(docs, window_size)
        .withColumn("stays", F.explode(F.array(should_keep)))
        .filter("stays")
    )
    return filtered_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus from each document."""
    return find_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def _strip_repeated_lines(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each ``row``, its ``lines``, duplicate line indices (``covered``) and new ``text``."""
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    lines = F.col("lines")
    non_blank = F.col("filled")
    covered = F.col("covered")
    duplicate_starts = F.array_except(
        index_array(F.size(non_blank) - window_size + 1),
        F.coalesce("first_seen", F.array()),
    )
    spans = F.transform(
        duplicate_starts,
        lambda i: F.sequence(non_blank[i], non_blank[i + window_size - 1]),
    )
    remaining_lines = F.transform(
        F.array_except(index_array(F.size(lines)), covered), lambda i: lines[i]
    )
    return (
        keyed_docs.join(_find_first_occurrences(docs, window_size), "key", "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn(
            "filled",
            F.filter(index_array(F.size(lines)), lambda i: _trim_line(lines[i]) != ""),
        )
        .withColumn("covered", F.array_distinct(F.flatten(spans)))
        .withColumn(
            "text", F.when(lines.isNotNull(), F.array_join(remaining_lines, "\n"))
        )
    )


def _find_first_occurrences(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the positions of first-occurrence windows (``first_seen``) per document ``key``.

    All other windows are duplicates and need no lookup. This avoids skew: even the most frequent
    window is partially aggregated to one row per task and is never used as a join key.
    """

    def hash_windows(lines: Column) -> Column:
        return F.transform(
            index_array(F.size(lines) - window_size + 1),
            lambda i: F.unhex(
                F.md5(F.array_join(F.slice(lines, i + 1, window_size), "\n"))
            ),
        )

    non_blank_lines = F.array_remove(F.transform(F.split("text", "\n"), _trim_line), "")
    return (
        docs.select(document_key().alias("key"), "text")
        .select(
            "key", F.posexplode(let(non_blank_lines, hash_windows)).alias("at", "hash")
        )
        .groupBy("hash")
        .agg(F.min(F.struct("key", "at")).alias("first"))
        .select("first.*")
        .groupBy("key")
        .agg(F.collect_list("at").alias("first_seen"))
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE))
