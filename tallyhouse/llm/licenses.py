"""License notice detection with a paragraph classifier, scored using only Spark SQL functions."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import license_texts as texts
from tallyhouse.llm.frames import document_key, let, literal_table, read_corpus_table
from tallyhouse.llm.logistic import SparseRows, fit_logistic

UNKNOWN = "unknown"
MAX_EXAMPLES = 3000
MIN_SIMILARITY = 0.8
# Matches a newline, unless it wraps a line of 40 or more characters mid-sentence.
PARAGRAPH_END = r"\n(?<![^\n]{39}[^.!?\s][ \r]{0,2}\n)"

TEMPLATES = {
    family: texts.NAMES.get(family, []) + texts.PASSAGES.get(family, [])
    for family in texts.NAMES | texts.PASSAGES
}

# N-grams made up only of stop words and numbers carry no license signal.
_STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with "
    "und dem les des et est de los".split()
)
_HOLDOUT_INTERVAL = 5


class LicenseModel(NamedTuple):
    """Calibrated log-odds coefficients (family vs. unknown) and templates for each family."""

    families: list[str]
    bias: list[float]
    weights: dict[str, list[float]]
    templates: Mapping[str, Sequence[str]]


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel | None = None,
    min_similarity: float = MIN_SIMILARITY,
    separator: str = PARAGRAPH_END,
) -> DataFrame:
    """Return ``doc_id``, sorted confirmed license ``families`` and all ``findings`` for each row.

    Text is split into paragraphs on the ``separator`` regex; the default keeps line-wrapped notices
    together. A finding is a ``paragraph`` (zero-based index) whose predicted class is a license
    ``family`` rather than unknown. It includes that family's ``probability`` and the
    ``unknown_probability``. Its ``similarity`` is the highest fraction of a template's n-grams
    present in the paragraph, across the family's templates. It is ``confirmed`` if that is at least
    ``min_similarity``. Only matched n-grams are shuffled, never the text.

    Null or empty text has no findings, and long text is not truncated. Ties resolve to the unknown
    class, then to the first family alphabetically. IDs pass through unchanged, and duplicate rows
    each get the same result. Other columns are ignored. Empty input produces empty output.
    """
    spark, model = docs.sparkSession, model or default_model()
    keyed_docs = docs.select(document_key().alias("key"), "text")
    templates_df = literal_table(
        spark,
        [
            {
                "family": family,
                "templates": [sorted(_extract_ngrams(text)) for text in templates],
            }
            for family, templates in model.templates.items()
        ],
        "family string, templates array<array<string>>",
    )
    overlaps = F.transform(
        "templates", lambda t: F.size(F.array_intersect(t, "grams")) / F.size(t)
    )
    finding = F.struct(
        "paragraph",
        "family",
        "probability",
        "unknown_probability",
        "similarity",
        "confirmed",
    )
    findings_df = (
        _classify_paragraphs(keyed_docs, model, separator)
        .join(F.broadcast(templates_df), "family", "left")
        .withColumn("similarity", F.coalesce(F.array_max(overlaps), F.lit(0.0)))
        .withColumn("confirmed", F.col("similarity") >= min_similarity)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(finding)).alias("findings"))
    )
    findings = F.coalesce("findings", F.array())
    confirmed_families = F.filter(findings, lambda x: x.confirmed).family
    return keyed_docs.join(findings_df, "key", "left").select(
        "key.doc_id",
        F.sort_array(F.array_distinct(confirmed_families)).alias("families"),
        findings.alias("findings"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families and matching paragraphs for each document in the corpus."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def train_model(
    examples: Iterable[tuple[str, str]],
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_examples: int = MAX_EXAMPLES,
) -> LicenseModel:
    """Fit a sparse logistic regression on the unigrams and bigrams of labeled paragraphs.

    ``examples`` are (paragraph, label) pairs, where the label is a family or ``UNKNOWN``. At most
    ``max_examples`` are read, which also bounds the size of the broadcast model. Every fifth
    example is held out to calibrate the temperature and the odds of the unknown class.
    """
    paragraphs, labels = zip(*islice(examples, max_examples))
    families = sorted(set(labels) - {UNKNOWN})
    ngrams = [sorted(_extract_ngrams(paragraph)) for paragraph in paragraphs]
    doc_freq = Counter(gram for paragraph_grams in ngrams for gram in paragraph_grams)
    required = {
        gram
        for group in templates.values()
        for text in group
        for gram in _extract_ngrams(text)
    }
    vocabulary = sorted(
        required | {gram for gram, count in doc_freq.items() if count > 1}
    )
    gram_ids = {gram: i for i, gram in enumerate(vocabulary)}
    bias_id = len(vocabulary)

    def vectorize(indices: np.ndarray) -> tuple[SparseRows, np.ndarray]:
        feature_ids = (
            [bias_id, *(gram_ids[gram] for gram in ngrams[i] if gram in gram_ids)]
            for i in indices
        )
        features = SparseRows.of(
            (dict.fromkeys(ids, 1.0) for ids in feature_ids), bias_id + 1
        )
        return features, np.array(
            [[labels[i] == family for i in indices] for family in families]
        )

    is_holdout = np.arange(len(labels)) % _HOLDOUT_INTERVAL == 0
    is_ngram = np.arange(bias_id + 1) < bias_id
    # Keep n-gram weights non-negative so that other text in a paragraph cannot mask a notice.
    weights = fit_logistic(
        *vectorize(np.flatnonzero(~is_holdout)),
        prior=np.zeros((len(families), bias_id + 1)),
        l1=np.where(is_ngram, 0.05, 0.0),
        l2=0.02,
        lowest=np.where(is_ngram, 0.0, -np.inf),
        steps=150,
    )
    features, targets = vectorize(np.flatnonzero(is_holdout))
    scale, shift = _fit_calibration(features.times(weights), targets)
    *coefs, intercepts = (scale * weights).T.round(4)
    pruned_weights = {
        g: w.tolist() for g, w in zip(vocabulary, coefs) if w.any() or g in required
    }
    return LicenseModel(
        families, (intercepts + shift).tolist(), pruned_weights, templates
    )


@cache
def default_model() -> LicenseModel:
    """Return the cached model trained on ``generate_notice_examples``."""
    return train_model(generate_notice_examples())


def generate_notice_examples(seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield an infinite stream of labeled paragraphs: synthetic notices and hard negatives."""
    rng = random.Random(seed)
    tokenized_texts = map(_words, [*texts.HARD_NEGATIVES, *chain(*TEMPLATES.values())])
    filler_words = sorted(
        {word for words in tokenized_texts if len(words) > 1 for word in words}
    )

    def make_grant(name: str) -> str:
        prefix = " ".join(
            map(rng.choice, (texts.SUBJECTS, texts.VERBS, texts.PREPOSITIONS))
        )
        return f"{prefix if rng.random() < 0.8 else ''} {name} {rng.choice(texts.VERSIONS)}"

    def make_notice(family: str) -> str:
        template = rng.choice(TEMPLATES[family])
        if template in texts.NAMES.get(family, []):
            return make_grant(template)
        words = template.split()
        return " ".join(word for word in words if len(words) < 8 or rng.random() < 0.9)

    def make_filler() -> str:
        random_text = " ".join(rng.sample(filler_words, rng.randint(1, 30)))
        return rng.choice([random_text, random_text, rng.choice(texts.HARD_NEGATIVES)])

    def make_negative() -> str:
        return (
            make_filler()
            if rng.random() < 0.75
            else make_grant(rng.choice(texts.OTHER_NAMES))
        )

    # Single tokens from license names are ambiguous ("mit" is German, "sa" is French), so label
    # them as unknown.
    tokenized_names = map(_words, chain(*texts.NAMES.values()))
    name_tokens = sorted(
        {word for words in tokenized_names if len(words) > 1 for word in words}
    )
    yield from ((token, UNKNOWN) for token in name_tokens for _ in range(3))
    while True:
        family = UNKNOWN if rng.random() < 0.4 else rng.choice(list(TEMPLATES))
        parts = [make_negative() if family == UNKNOWN else make_notice(family)]
        if rng.random() < 0.4:
            parts.append(make_filler())
        # An open license takes precedence over the "All rights reserved" that often precedes it.
        if family != UNKNOWN and rng.random() < 0.15:
            parts.append("Copyright the authors. All rights reserved")
        yield ". ".join(rng.sample(parts, len(parts))), family


def _fit_calibration(logits: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and shift (relative to unknown) that minimize log loss.

    Targets are smoothed, as in Platt scaling, to avoid overconfidence when the fit is perfect.
    """
    smoothed = (targets * targets.shape[1] + 1 / len(targets)) / (targets.shape[1] + 2)

    def log_loss(params: tuple[float, float]) -> float:
        calibrated = params[0] * logits + params[1]
        return (
            np.logaddexp.reduce(calibrated, initial=0.0).sum()
            - (calibrated * smoothed).sum()
        )

    grid = ((scale / 10, shift / 2) for scale in range(5, 21) for shift in range(-6, 7))
    return min(grid, key=log_loss)


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def _extract_ngrams(text: str) -> set[str]:
    words = _words(text)
    return {
        " ".join(gram)
        for gram in [*zip(words), *pairwise(words)]
        if not all(word in _STOP_WORDS or word.isdigit() for word in gram)
    }


def _ngram_column(text: Column) -> Column:
    """Return the distinct unigrams and bigrams of ``text``, a superset of ``_extract_ngrams``."""

    def add_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.array_union(words, bigrams)

    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return let(
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0), add_bigrams
    )


def _classify_paragraphs(
    keyed_docs: DataFrame, model: LicenseModel, separator: str
) -> DataFrame:
    """Return the paragraphs classified as a license family, with their in-vocabulary ``grams``."""
    weights_df = literal_table(
        keyed_docs.sparkSession,
        [{"gram": gram, "weights": weights} for gram, weights in model.weights.items()],
        "gram string, weights array<double>",
    )
    sums = [F.sum(F.col("weights")[i]) for i in range(len(model.families))]
    # Duplicate rows share a key and each contribute their n-grams, so divide by the copy count.
    n_copies = F.count("*") / F.size(F.collect_set("gram"))
    logits = F.array(
        *(F.round(total / n_copies + bias, 6) for total, bias in zip(sums, model.bias))
    )
    max_logit = F.array_max("logits")
    normalizer = F.aggregate(
        "logits", F.exp(-max_logit), lambda acc, x: acc + F.exp(x - max_logit)
    )
    return (
        keyed_docs.select(
            "key", F.posexplode(F.split("text", separator)).alias("paragraph", "text")
        )
        .select(
            "key", "paragraph", F.explode(_ngram_column(F.col("text"))).alias("gram")
        )
        .join(F.broadcast(weights_df), "gram")
        .groupBy("key", "paragraph")
        .agg(logits.alias("logits"), F.collect_set("gram").alias("grams"))
        .filter(max_logit > 0)
        .select(
            "key",
            "paragraph",
            "grams",
            F.lit(model.families)[F.array_position("logits", max_logit) - 1].alias(
                "family"
            ),
            (1 / normalizer).alias("probability"),
            (F.exp(-max_logit) / normalizer).alias("unknown_probability"),
        )
    )
