"""Toxicity scoring: detect insults and threats by matching clauses against a weighted grammar."""

import math
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import split_batches
from tallyhouse.llm.frames import read_corpus_table, text_or_empty
from tallyhouse.llm.grammar import (
    TOKEN_CLASSES,
    HARM,
    INSULT,
    WORD,
    Clause,
    find_matching_clauses,
    normalize,
    tokenize,
)
from tallyhouse.llm.logistic import SparseRows, fit_logistic
from tallyhouse.sources.scratch import staged

MAX_EXAMPLES = 50_000
MAX_TERMS = 20_000

# Common insults in English, German, French and Spanish. Training extends and reweights this list.
_INSULTS = (
    "idiot idiots moron morons imbecile stupid dumb loser losers pathetic worthless disgusting "
    "scum trash clown jerk bastard asshole dummkopf trottel abschaum arschloch crétin imbécile "
    "abruti connard idiota imbécil estúpido gilipollas"
)
_THREAT_TERM = "<threat>"
_STEM_LENGTHS = range(4, 9)
_MIN_LIFT = 4
_WORD_CACHE_SIZE = 1 << 18
_SCORE_TYPE = pa.struct(
    [("score", pa.float64()), ("n_clauses", pa.int64()), ("worst", pa.string())]
)


@dataclass(frozen=True)
class Lexicon:
    """Severity weight of each term, in log odds. A term is a word, or a stem followed by ``*``.

    The default needs no training: it flags a threat, a targeted insult, or two untargeted insults.
    """

    severity: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(_INSULTS.split(), 3.0)
        | {_THREAT_TERM: 9.0}
    )
    bias: float = -4.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), ``n_clauses`` matched and ``worst_clause``.

    A clause's score is the total severity of its matches, weighted by the grammar for target,
    negation and reported speech. The clause scores plus the bias give the text's log odds. The
    score depends only on the text.

    A null or empty text has no clauses and so gets the lowest score. Long texts are not truncated.
    Ties for the worst clause go to the first. Ids are passed through unchanged, and duplicate rows
    are preserved. Other columns are ignored, and empty input gives empty output.
    """
    return docs.select("doc_id", _toxicity_column(lexicon).alias("verdict")).select(
        "doc_id",
        "verdict.score",
        "verdict.n_clauses",
        F.col("verdict.worst").alias("worst_clause"),
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below 0.5, with all their columns."""
    return docs.filter(_toxicity_column(lexicon)["score"] < 0.5)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend and reweight the default lexicon from ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_examples`` labelled rows are sampled by hash, and their texts are deduplicated.
    Spark selects up to ``max_terms`` words and stems that are far more frequent in toxic texts, and
    runs the grammar with them. A sparse logistic regression on the matches then fits the severities.

    Rows with a null id or label are ignored, and conflicting labels resolve to toxic. If either
    class has no examples, the default lexicon is returned.
    """
    with staged(
        docs.sparkSession, _sample_labelled_texts(docs, labels, max_examples)
    ) as labelled:
        # Apply the limit again, because duplicate ids can yield more texts than labels.
        lowest_hashes = (
            labelled.select("content").orderBy("content").limit(max_examples)
        )
        examples = labelled.filter(
            F.col("content") <= F.lit(lowest_hashes.agg(F.max("content")).first()[0])
        )
        n_toxic, n_clean = examples.agg(
            F.count_if("toxic"), F.count_if(~F.col("toxic"))
        ).first()
        if not n_toxic or not n_clean:
            return Lexicon()

        selected_terms = _select_discriminative_terms(
            examples, n_toxic, n_clean, max_terms
        )
        terms = sorted({*Lexicon().severity, *selected_terms})
        features = examples.mapInArrow(
            partial(
                _sum_term_weights, {term: column for column, term in enumerate(terms)}
            ),
            "content long, toxic boolean, weights map<int, double>",
        )
        return _fit_lexicon(
            terms, sorted(features.collect(), key=lambda row: row.content), Lexicon()
        )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in a corpus directory, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, learn_lexicon(docs, read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_clauses",
        "worst_clause",
    )


def _sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return the distinct texts of up to ``limit`` labelled ids, each with a ``content`` hash."""
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    texts = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    distinct_texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return distinct_texts.withColumn("content", F.xxhash64("text"))


def _select_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> list[str]:
    """Return the words and stems with high lift in toxic texts, most discriminative first."""
    lift = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / n_clean)
    ranked_terms = (
        examples.mapInArrow(_count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") > 1) & (lift >= _MIN_LIFT))
        .orderBy(F.desc(F.col("toxic") * F.log(lift)), "term")
    )
    return [row.term for row in ranked_terms.take(limit)]


def _fit_lexicon(terms: list[str], examples: list, prior: Lexicon) -> Lexicon:
    bias_index = len(terms)
    features = SparseRows.of(
        (row.weights | {bias_index: 1.0} for row in examples), bias_index + 1
    )
    is_term = np.arange(bias_index + 1) < bias_index
    (weights,) = fit_logistic(
        features,
        targets=np.array([[row.toxic for row in examples]], float),
        prior=np.array(
            [[*(prior.severity.get(term, 0.0) for term in terms), prior.bias]]
        ),
        l1=np.where(is_term, 1.0, 0.0),
        l2=np.where(is_term, 0.01, 1.0),
        lowest=np.where(is_term, 0.0, -np.inf),
        steps=600,
    ).tolist()
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights) if weight},
        weights[bias_index],
    )


def _terms_for_word(word: str | None) -> list[str]:
    """Return the lexicon terms that apply to a matched word, or the threat term for ``None``."""
    if word is None:
        return [_THREAT_TERM]
    return [
        word,
        *(word[:length] + "*" for length in _STEM_LENGTHS if length <= len(word)),
    ]


def _make_clause_matcher(
    terms: Collection[str],
) -> Callable[[list[str]], Iterator[Clause]]:
    """Build a function from tokens to matched clauses, treating words matching ``terms`` as insults."""
    prefixes = {term[: _STEM_LENGTHS[0]] for term in terms}

    @lru_cache(_WORD_CACHE_SIZE)
    def classify_token(token: str) -> int:
        in_lexicon = token[: _STEM_LENGTHS[0]] in prefixes and any(
            t in terms for t in _terms_for_word(token)
        )
        return INSULT if in_lexicon else TOKEN_CLASSES.get(token, WORD)

    def match_clauses(tokens: list[str]) -> Iterator[Clause]:
        classes = list(map(classify_token, tokens))
        if INSULT in classes or HARM in classes:
            yield from find_matching_clauses(tokens, classes)

    return match_clauses


def _make_line_prefilter(terms: Collection[str]) -> Callable[[str], str]:
    """Build a function that keeps only the lines containing a lexicon term or a ``HARM`` token.

    The grammar cannot match any other line, and Aho-Corasick search is far faster than tokenizing.
    """
    automaton = ahocorasick.Automaton()
    for term in (
        *terms,
        *(token for token, token_class in TOKEN_CLASSES.items() if token_class == HARM),
    ):
        automaton.add_word(term.removesuffix("*"), term)
    automaton.make_automaton()

    def filter_lines(text: str) -> str:
        return "\n".join(
            line for line in normalize(text).split("\n") if any(automaton.iter(line))
        )

    return filter_lines


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term's document frequency in the toxic and the clean texts of each batch."""
    for batch in split_batches(batches):
        word_sets = (
            set(tokenize(text)).difference(TOKEN_CLASSES)
            for text in batch["text"].to_pylist()
        )
        word_lists = pa.array(map(list, word_sets), pa.list_(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        rows = word_lists.value_parent_indices().to_numpy()
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for word_terms in _term_arrays(words.dictionary):
            terms = word_terms.dictionary
            codes = word_terms.indices.fill_null(-1).take(words.indices)
            term_row_pairs = codes.to_numpy().astype(np.int64) * len(batch) + rows
            term_indices, row_indices = np.divmod(
                pc.unique(term_row_pairs[term_row_pairs >= 0]).to_numpy(), len(batch)
            )
            toxic_counts = np.bincount(
                term_indices[is_toxic[row_indices]], minlength=len(terms)
            )
            clean_counts = (
                np.bincount(term_indices, minlength=len(terms)) - toxic_counts
            )
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
            )


def _term_arrays(words: pa.Array) -> Iterator[pa.DictionaryArray]:
    """Vectorized ``_terms_for_word``: yield the words, then stems per length (null if too short)."""
    yield words.dictionary_encode()
    word_lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.less(word_lengths, length), None, stems).dictionary_encode()


def _sum_term_weights(
    columns: dict[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Sum the grammar's match weights per term for each example."""
    match_clauses = _make_clause_matcher(columns)

    def compute_weights(text: str) -> list[tuple[int, float]]:
        totals = Counter()
        for clause in match_clauses(tokenize(text)):
            for word, weight in clause.matches:
                totals.update(
                    {
                        columns[term]: weight
                        for term in _terms_for_word(word)
                        if term in columns
                    }
                )
        return list(totals.items())

    for batch in split_batches(batches):
        term_weights = pa.array(
            map(compute_weights, batch["text"].to_pylist()),
            pa.map_(pa.int32(), pa.float64()),
        )
        yield batch.select(["content", "toxic"]).append_column("weights", term_weights)


def _toxicity_column(lexicon: Lexicon) -> Column:
    severity, bias = lexicon.severity, lexicon.bias

    def score_clause(clause: Clause) -> float:
        return sum(
            weight * severity.get(term, 0.0)
            for word, weight in clause.matches
            for term in _terms_for_word(word)
        )

    def score_text(match_clauses: Callable, text: str) -> tuple[float, int, str | None]:
        tokens = tokenize(text)
        clauses = list(match_clauses(tokens))
        worst_clause = max(clauses, key=score_clause, default=None)
        score = 1 / (1 + math.exp(-bias - sum(map(score_clause, clauses))))
        return (
            score,
            len(clauses),
            worst_clause and " ".join(tokens[worst_clause.start : worst_clause.end]),
        )

    @F.arrow_udf("score double, n_clauses long, worst string")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        match_clauses = _make_clause_matcher(severity)
        filter_lines = _make_line_prefilter(severity)
        for texts in batches:
            yield pa.array(
                [
                    score_text(match_clauses, filter_lines(text.as_py()))
                    for text in texts
                ],
                _SCORE_TYPE,
            )

    return score_batches(text_or_empty())
