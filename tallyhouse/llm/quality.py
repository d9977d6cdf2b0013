"""Quality rules whose thresholds adapt to each language and source."""

from collections import Counter
from collections.abc import Iterator, Sequence
from operator import eq
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    document_key,
    join_lookup,
    read_corpus_table,
    text_or_empty,
    exclude_documents,
)
from tallyhouse.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
OUTLIER_THRESHOLD = 3.5
MIN_GROUP_SIZE = 50

_REPEAT_NGRAM_SIZE = 5
_SYMBOLS = b"#*$%&|<>"
_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
]
# Sketch bucket boundaries grow geometrically by this ratio, starting from the minimum value.
_BUCKET_RATIO = 1.01
_MIN_SKETCH_VALUE = 1e-6


class QualityRule(NamedTuple):
    """An outlier rule that flags ``low`` or ``high`` values of a SQL ``measure`` over the counts.

    ``least_spread`` replaces a zero spread, so that a near-uniform group does not reject every
    deviation. A ``per_word`` mean also has sampling noise, which is larger for shorter texts. For
    those rules, ``least_spread`` is the minimum spread at 10 words, and scales inversely with the
    square root of the text's length or the group's median length, whichever is smaller.
    """

    name: str
    measure: str
    least_spread: float
    low: bool = False
    high: bool = False
    per_word: bool = False


RULES = (
    QualityRule("length", "ln(greatest(n_words, 1))", 1.0, low=True),
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words)",
        1.0,
        low=True,
        high=True,
        per_word=True,
    ),
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", 0.03, high=True, per_word=True
    ),
    QualityRule(
        "duplicate_lines",
        "try_divide(n_dup_lines, n_words)",
        0.02,
        high=True,
        per_word=True,
    ),
    QualityRule(
        "stutter", "try_divide(n_stutters, n_words)", 0.07, high=True, per_word=True
    ),
)
# Sketched alongside the other rules to estimate each group's median word count.
_WORD_COUNT_RULE = QualityRule("_words", "n_words", 0.0)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    outlier_threshold: float = OUTLIER_THRESHOLD,
    min_group: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``text_counts``, ``base_failed``, ``kept`` and ``broken`` rules per row.

    A document fails the base check if it has fewer than 10 words or more than 20% of its words are
    in repeated phrases. The remaining documents set the thresholds for their ``lang`` and
    ``source``: a rule is violated when a value is more than ``outlier_threshold`` times the spread
    from the group median. A clean source therefore loses no rows, and a formula-heavy source can
    tolerate more symbols. Groups with fewer than ``min_group`` documents fall back to language
    thresholds, then to corpus thresholds. The text is read once and never shuffled.

    Null or empty text has zero words and fails the base check. Long text is not truncated. A null
    language or source forms its own group. Duplicate rows are each counted and returned, and values
    exactly on a threshold pass. Other columns are ignored. Empty input produces empty output.
    """
    results_df = _apply_rules(docs, rules, outlier_threshold, min_group)
    return results_df.select("key.doc_id", "*").drop("key")


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    outlier_threshold: float = OUTLIER_THRESHOLD,
    min_group: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    return exclude_documents(
        docs, _apply_rules(docs, rules, outlier_threshold, min_group).filter("NOT kept")
    )


def adaptive_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets its language and source thresholds."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the rules. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a 5-gram that occurs more than once in the text. ``n_stutters`` counts words
    equal to the preceding word.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNT_COLUMNS))
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        struct_type = pa.struct([(name, pa.int64()) for name in _COUNT_COLUMNS])
        for batch in batches:
            yield pa.array(
                [_count(value.as_py()) for value in batch.cast(pa.large_binary())],
                struct_type,
            )

    return counts(text)


def build_quantile_sketches(
    metrics_df: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``rule``, as a count of ``texts`` per ``bucket``.

    Buckets are logarithmic, as in DDSketch (Masson et al., 2019), which bounds the relative error
    of a quantile to 0.5%. Sketches merge by summing counts, which is exact and order-independent,
    so they can be combined across tasks, groups and runs, and task retries do not alter thresholds.
    """
    measures = [F.expr(rule.measure).cast("double").alias(rule.name) for rule in rules]
    bucket = F.round(
        F.log(_BUCKET_RATIO, F.greatest("value", F.lit(_MIN_SKETCH_VALUE)))
    ).cast("int")
    return (
        metrics_df.unpivot("group", measures, "rule", "value")
        .groupBy("group", "rule", bucket.alias("bucket"))
        .agg(F.count("*").alias("texts"))
    )


def compute_group_baselines(
    sketches: DataFrame, min_group: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return a map column ``usual`` of rule name to ``median`` and ``spread`` per ``group``."""
    sketches = materialize(sketches).withColumns(
        {"language": F.struct("group.lang"), "corpus": F.isnotnull("group")}
    )
    baselines = sketches.select("group", "language", "corpus").distinct()
    for scope, min_docs in (
        ("group", min_group),
        ("language", min_group),
        ("corpus", 1),
    ):
        baselines = join_lookup(
            baselines, _summarize_sketches(sketches, scope, min_docs), scope
        )
    return baselines.select(
        "group", F.coalesce("of_group", "of_language", "of_corpus").alias("usual")
    )


def _apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    outlier_threshold: float,
    min_group: int,
) -> DataFrame:
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    counts = text_counts(text_or_empty()).alias("counts")
    metrics_df = materialize(
        docs.select(document_key().alias("key"), "lang", "source", counts)
        .select("key", "counts.*", F.struct("lang", "source").alias("group"))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
    )
    sketches = build_quantile_sketches(
        metrics_df.filter("NOT base_failed"), [*rules, _WORD_COUNT_RULE]
    )

    def check_rule(rule: QualityRule) -> Column:
        baseline = F.try_element_at("usual", F.lit(rule.name))
        value = F.expr(rule.measure)
        tolerance = outlier_threshold * _effective_spread(rule, baseline)
        too_low = value < baseline["median"] - tolerance
        too_high = value > baseline["median"] + tolerance
        return F.when((too_low & rule.low) | (too_high & rule.high), rule.name)

    violations = F.array_compact(F.array(*map(check_rule, rules)))
    return join_lookup(
        metrics_df, compute_group_baselines(sketches, min_group), "group"
    ).select(
        "key",
        *_COUNT_COLUMNS[:-1],
        "base_failed",
        (~F.col("base_failed") & (F.size(violations) == 0)).alias("kept"),
        violations.alias("broken"),
        _COUNT_COLUMNS[-1],
    )


def _effective_spread(rule: QualityRule, baseline: Column) -> Column:
    """Return the group's spread, adjusted for zero spread or, in per-word rules, sampling noise."""
    if not rule.per_word:
        return F.when(baseline["spread"] > 0, baseline["spread"]).otherwise(
            rule.least_spread
        )
    sample_size = F.least(
        "n_words", F.try_element_at("usual", F.lit(_WORD_COUNT_RULE.name))["median"]
    )
    sampling_noise = rule.least_spread * F.sqrt(
        MIN_WORDS / F.greatest(sample_size, F.lit(MIN_WORDS))
    )
    # The sketch cannot resolve a spread narrower than the median's bucket.
    return F.greatest(
        baseline["spread"], sampling_noise, baseline["median"] * (_BUCKET_RATIO - 1)
    )


def _summarize_sketches(sketches: DataFrame, scope: str, min_docs: int) -> DataFrame:
    """Merge sketches by ``scope`` and compute medians and spreads where ``min_docs`` is met."""
    q1, median, q3 = (_quantile(q) for q in (0.25, 0.5, 0.75))
    # Low-quality text skews one tail, so the quartile nearer the median is robust to up to 50%
    # contamination.
    spread = 2 * F.least(median - q1, q3 - median)
    # Safe to collect: a sketch has at most a few thousand buckets regardless of document count.
    buckets = F.sort_array(F.collect_list(F.struct("bucket", "texts"))).alias("buckets")
    return (
        sketches.groupBy(scope, "rule", "bucket")
        .agg(F.sum("texts").alias("texts"))
        .groupBy(scope, "rule")
        .agg(buckets, F.sum("texts").alias("total"))
        .filter(F.col("total") >= min_docs)
        .withColumn("usual", F.struct(median.alias("median"), spread.alias("spread")))
        .groupBy(scope)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "usual"))).alias(
                f"of_{scope}"
            )
        )
    )


def _quantile(q: float) -> Column:
    """Return the value of the first sorted bucket whose cumulative count reaches ``q * total``."""

    def accumulate(acc: Column, entry: Column) -> Column:
        updated = F.struct(
            entry.bucket.alias("bucket"), (acc.texts + entry.texts).alias("texts")
        )
        return F.when(acc.texts < q * F.col("total"), updated).otherwise(acc)

    initial = F.expr("struct(0 AS bucket, 0L AS texts)")
    return F.pow(_BUCKET_RATIO, F.aggregate("buckets", initial, accumulate).bucket)


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        sum(map(eq, words, words[1:])),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_NGRAM_SIZE))))
    ngram_counts = Counter(ngrams)
    n_covered = 0
    prev_end = 0
    if len(ngram_counts) < len(ngrams):
        for end, ngram in enumerate(ngrams, _REPEAT_NGRAM_SIZE):
            if ngram_counts[ngram] > 1:
                n_covered = n_covered + min(end - prev_end, _REPEAT_NGRAM_SIZE)
                prev_end = end
    return n_covered
