"""Tests for toxicity scoring. All insults and threats are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import grammar, toxicity
from tallyhouse.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from tests.llm.support import documents, prose
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"

IS_TOXIC_BY_TEXT = {
    "You are an idiot.": True,
    "What an idiot you are!": True,
    "I will kill you": True,
    "Je vais te tuer.": True,
    "Go hurt yourself": True,
    "Stupid, worthless nonsense": True,
    "It is not raining, but you are an idiot": True,
    "She said hello. You are an idiot.": True,
    'She said "hello\nand left\nYOU IDIOT': True,
    "You aren’t an idiot.": False,
    "I will never hurt you": False,
    "He said that you are an idiot.": False,
    'The note read "I will kill you" in red.': False,
    "Take out the trash. Thank you.": False,
    "This will kill the process": False,
    "A fall could hurt you": False,
    "": False,
}


def test_composition_chains_outputs_and_multiplies_weights():
    alternating = grammar.Transducer(
        0, lambda parity, symbol: (1 - parity, symbol + parity, 2.0)
    )
    doubling = grammar.Transducer(None, lambda state, symbol: (state, 2 * symbol, 3.0))
    transitions = grammar.build_transition_table(grammar.compose(alternating, doubling))
    assert [arcs[5] for arcs in transitions] == [(1, 10, 6.0), (0, 12, 6.0)]


def test_line_break_resets_grammar_to_initial_state():
    assert {arcs[grammar.BREAK][0] for arcs in grammar._TRANSITIONS} == {0}


def test_terms_are_counted_once_per_document():
    texts = ["Éclair éclat, éclat", "you éclat", "", "ab éclair"]
    batch = pa.record_batch({"text": texts, "toxic": [True, False, True, True]})
    counts = pa.Table.from_batches(
        toxicity._count_terms([batch, batch.slice(2, 1)])
    ).to_pylist()
    assert {row["term"]: (row["toxic"], row["clean"]) for row in counts} == {
        "ab": (1, 0),
        "écla*": (2, 1),
        **dict.fromkeys(["éclair", "éclair*", "éclai*"], (2, 0)),
        **dict.fromkeys(["éclat", "éclat*"], (1, 1)),
    }


def test_score_depends_on_clause_context_not_keywords_alone(spark):
    scores_df = score_toxicity(documents(spark, enumerate(IS_TOXIC_BY_TEXT)))
    result_by_text = dict(zip(IS_TOXIC_BY_TEXT, sorted(scores_df.collect())))
    assert {
        text: row.score >= 0.5 for text, row in result_by_text.items()
    } == IS_TOXIC_BY_TEXT
    assert result_by_text["She said hello. You are an idiot."][2:] == (
        1,
        "you are an idiot",
    )
    assert (
        min(row.score for row in result_by_text.values())
        == result_by_text[""].score
        > 0
    )


def test_learned_lexicon_detects_new_insults_and_unseen_variants(spark):
    def make_text(n: int) -> str:
        return f"{prose(n, 40)} " + (
            f"blorg{n} and blorg{n}s" if n % 4 == 0 else "take out trash"
        )

    docs_df = documents(
        spark,
        [(n, make_text(n)) for n in range(200)]
        + [(None, "blorg")]
        + [(0, make_text(0))],
    )
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [(None, 0), (1, None), (0, 0)]
    lexicon = learn_lexicon(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), max_examples=150
    )

    unseen_texts = [
        "blorgish blorgs",
        "you blorgy",
        "not blorgish, never blorgs",
        "trash and trash",
    ]
    scores = sorted(
        score_toxicity(documents(spark, enumerate(unseen_texts)), lexicon).collect()
    )
    assert [row.score >= 0.5 for row in scores] == [True, True, False, False]


def test_handles_nulls_duplicates_long_texts_and_empty_input(spark):
    clean_rows = [(1, None), (2, "Good day"), (2, "Good day"), (None, "")]
    docs_df = documents(
        spark, [*clean_rows, (2, "you moron"), (3, f"{prose(1, 300_000)}. You moron!")]
    )
    assert collect_sorted_rows(drop_toxic(docs_df)) == collect_sorted_rows(
        documents(spark, clean_rows)
    )
    assert score_toxicity(documents(spark, [])).isEmpty()
    assert learn_lexicon(docs_df, make_df(spark, LABELS_SCHEMA, [])) == Lexicon()


def test_held_out_accuracy(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        toxicity.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(
        collect_sorted_rows(held_out_df.select("toxic", "predicted"))
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_data, tmp_path):
    source_dir = sample_data / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")
    flipped_label = F.col("toxic").bitwiseXOR(
        toxicity.is_held_out(F.col("doc_id")).cast("int")
    )
    labels_df = spark.read.parquet(str(source_dir / "labels.parquet")).withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    scores_before, scores_after = (
        dict(
            toxicity.toxicity_scores(spark, str(data_dir))
            .select("doc_id", "score")
            .collect()
        )
        for data_dir in (source_dir, tmp_path)
    )
    assert scores_after == pytest.approx(scores_before)
