"""Substring deduplication: remove long passages repeated in a corpus, found by recompression."""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    enumerate_ranges,
    hash_windows,
    hash_words,
    split_batches,
)
from tallyhouse.llm.frames import WHITESPACE, read_corpus_table, text_or_empty
from tallyhouse.llm.recompression import find_window_anchors

WINDOW_WORDS = 35

# A window set is encoded as its ``first`` start position and a ``mask`` with one bit per offset.
_MASK_BITS = 63
# Composite document key: the id, plus a hash of the text to distinguish rows that share an id.
_KEY_COLUMNS = ["id", "variant"]
_LOCATION_SCHEMA = "id long, variant int, first int"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"
_WORD_AND_SPACE = re.compile(rb"\s*\S+\s*")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    All occurrences are removed, including repeats within one document. Returns each row's
    ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``, ``n_removed`` and
    the ``removed`` word ranges.

    A window is treated as repeated until proven unique, in three passes over the corpus:

    1. Identical texts are repeated in full, so only one copy goes on to the next passes.
    2. Recompression gives each window an anchor, the highest-level symbol that it shares with every
       identical window. An anchor that occurs once proves all of its windows unique.
    3. The windows around shared anchors are compared by 128-bit fingerprints.

    Each pass is a count with map-side aggregation, and only symbols seen once are joined back. So a
    passage in a third of all documents costs one row per task, and occurrences are never paired.

    A null text is treated as empty, and a text shorter than the window is unchanged. Long texts are
    not truncated. Rows with a null or duplicate id are separate documents, so a duplicate row loses
    its words like any other copy. Other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    doc_texts = docs.select("doc_id", text_or_empty())
    numeric_id = F.coalesce(
        F.col("doc_id").try_cast("long"), F.xxhash64("doc_id", "text")
    )
    key_exprs = dict(zip(_KEY_COLUMNS, [numeric_id, F.hash("text")]))
    representatives = (
        doc_texts.withColumns(key_exprs)
        .groupBy(F.unhex(F.md5("text")))
        .agg(F.min(F.struct(*_KEY_COLUMNS)).alias("key"), F.count("*").alias("copies"))
        .select("key.*", "copies")
    )
    # Shuffle the texts once; every pass reuses the same exchange.
    keyed_texts = (
        doc_texts.repartition(*key_exprs.values())
        .withColumns(key_exprs)
        .join(representatives, _KEY_COLUMNS, "left")
    )
    distinct_texts = keyed_texts.filter("copies IS NOT NULL").select(
        *_KEY_COLUMNS, "text"
    )

    anchors = distinct_texts.mapInArrow(
        partial(_emit_anchors, window), f"{_LOCATION_SCHEMA}, mask long, symbol long"
    )
    unique_by_anchor = _filter_single_occurrences(anchors, ["symbol"])
    candidates = distinct_texts.join(
        _collect_per_document(unique_by_anchor, "cleared"), _KEY_COLUMNS, "left"
    ).mapInArrow(
        partial(_emit_candidate_windows, window),
        f"{_LOCATION_SCHEMA}, head long, tail long",
    )
    unique_by_content = _filter_single_occurrences(
        candidates, ["head", "tail"]
    ).withColumn("mask", F.lit(1).cast("long"))

    unique_windows = F.flatten(F.array_compact(F.array("by_anchor", "by_content")))
    return (
        keyed_texts.join(
            _collect_per_document(unique_by_anchor, "by_anchor"), _KEY_COLUMNS, "left"
        )
        .join(
            _collect_per_document(unique_by_content, "by_content"), _KEY_COLUMNS, "left"
        )
        .select(
            "doc_id",
            "text",
            F.when(F.col("copies") == 1, unique_windows).alias("cleared"),
        )
        .mapInArrow(
            partial(_remove_repeated_windows, window),
            StructType(
                [doc_texts.schema["doc_id"], *StructType.fromDDL(_RESULT_SCHEMA)]
            ),
        )
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's removed repeats of 35 words or more, and a digest of what remains."""
    result = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", f"[{WHITESPACE}]+", " "))
    return result.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "removed",
    )


def _filter_single_occurrences(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the non-key columns of the rows whose ``keys`` occur exactly once."""
    value_aggs = [
        F.min(column).alias(column) for column in df.columns if column not in keys
    ]
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("seen"), *value_aggs)
    return key_counts.filter("seen = 1").drop("seen", *keys)


def _collect_per_document(windows: DataFrame, output_column: str) -> DataFrame:
    """Collect each document's window sets into one list, bounded by the document's length."""
    window_sets = F.collect_list(F.struct("first", "mask")).alias(output_column)
    return windows.repartition(*_KEY_COLUMNS).groupBy(*_KEY_COLUMNS).agg(window_sets)


def _emit_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor occurrence, with the set of windows that it anchors."""
    for batch in split_batches(batches):
        word_hashes = hash_words(batch["text"])
        rows, starts = enumerate_ranges(np.maximum(word_hashes.sizes - window + 1, 0))
        if not len(rows):
            continue
        symbols, anchors = find_window_anchors(
            word_hashes.values, min(window, _MASK_BITS)
        )
        anchors = anchors[word_hashes.offsets[rows] + starts]
        distinct_anchors, first_indices, inverse = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        masks = np.zeros(len(distinct_anchors), np.int64)
        np.add.at(masks, inverse, 1 << (starts - starts[first_indices][inverse]))
        yield _build_location_batch(
            batch,
            rows[first_indices],
            starts[first_indices],
            mask=masks,
            symbol=symbols[distinct_anchors],
        )


def _emit_candidate_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window not yet proven unique, with the hashes of its two halves."""
    half_window = (window + 1) // 2
    for batch in split_batches(batches):
        word_hashes = hash_words(batch["text"])
        rows, starts = _find_candidate_windows(
            word_hashes.sizes, batch["cleared"], window
        )
        half_hashes = hash_windows(word_hashes.values, half_window)
        positions = word_hashes.offsets[rows] + starts
        yield _build_location_batch(
            batch,
            rows,
            starts,
            head=half_hashes[positions],
            tail=half_hashes[positions + window - half_window],
        )


def _remove_repeated_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Remove from each document the words of every window not proven unique."""
    for batch in split_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        word_counts = np.array([len(text.split()) for text in texts])
        spans = _merge_spans(
            *_find_candidate_windows(word_counts, batch["cleared"], window),
            window,
            len(texts),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(map(_remove_spans, texts, spans), batch["text"].type),
                "n_words": word_counts,
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "removed": pa.array(spans, _SPANS_TYPE),
            }
        )


def _build_location_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    **long_columns: np.ndarray,
) -> pa.RecordBatch:
    columns = {name: batch[name].take(rows) for name in _KEY_COLUMNS} | {
        "first": starts.astype(np.int32)
    }
    return pa.record_batch(
        columns | {name: values.view(np.int64) for name, values in long_columns.items()}
    )


def _find_candidate_windows(
    word_counts: np.ndarray, unique_windows: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start position of every window not in its row's ``unique_windows``."""
    window_counts = np.maximum(word_counts - window + 1, 0)
    rows, starts = enumerate_ranges(window_counts)
    window_sets = unique_windows.flatten()
    row_offsets = np.repeat(
        window_counts.cumsum() - window_counts,
        unique_windows.value_lengths().fill_null(0),
    )
    positions = row_offsets + window_sets.field("first").to_numpy()
    masks = window_sets.field("mask").to_numpy()
    is_candidate = np.ones(len(rows), bool)
    while len(masks):
        is_candidate[positions[masks & 1 == 1]] = False
        has_more_bits = masks > 1
        positions = positions[has_more_bits] + 1
        masks = masks[has_more_bits] >> 1
    return rows[is_candidate], starts[is_candidate]


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, window: int, n_rows: int
) -> list[list[tuple[int, int]]]:
    """Return the word ranges covered by each row's windows, merging any that overlap or touch."""
    is_span_start = (np.diff(rows, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > window
    )
    ends = starts[np.roll(is_span_start, -1)] + window
    spans = [[] for _ in range(n_rows)]
    for row, start, end in zip(
        rows[is_span_start].tolist(), starts[is_span_start].tolist(), ends.tolist()
    ):
        spans[row].append((start, end))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return text
    words = _WORD_AND_SPACE.findall(text)
    for start, end in spans:
        words[start:end] = [b""] * (end - start)
    return b"".join(words)
