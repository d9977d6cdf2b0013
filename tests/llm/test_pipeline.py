"""Tests for the corpus pipeline. The corpus, including its insults, is synthetic."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.segmentation import decode
from tallyhouse.sources.scratch import materialize
from tests.llm.support import documents, prose
from tests.support import make_df, collect_sorted_rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no tokenizer folder"
)

FOOTER = "Home\nAbout\nContact"


def write_corpus_folder(spark, folder, rows) -> str:
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.lit(-1),
    }
    tables = {
        "documents": documents(spark, rows).withColumns(metadata_columns),
        "labels": make_df(
            spark, "doc_id long, quality int, toxic int", [(1, 1, 0), (2, None, 1)]
        ),
        "benchmark": make_df(spark, "item_id long, text string", [(1, prose(99, 20))]),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_transforms_output_of_previous_stage(spark, tmp_path):
    rows = [
        (1, f"{prose(1, 30)}\n{FOOTER}"),
        (2, f"{prose(2, 30)}. You worthless idiot."),
        (3, f"{prose(3, 30)}\n{FOOTER}"),
        (4, FOOTER),
        (5, prose(3, 30).upper()),
        (6, f"{prose(6, 100_000)} {prose(99, 20)}"),
        (7, None),
        (8, ""),
        *[(None, prose(9, 30))] * 2,
    ]
    data_dir = write_corpus_folder(spark, tmp_path, rows)
    docs_df, retained_ids_per_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == input_df.columns
        retained_ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))]
        )
    assert retained_ids_per_stage == [
        [1, 3, 4, 5, 6, 7, 8, None, None],
        [1, 3, 5, 6, 7, 8, None, None],
        [1, 3, 6, 7, None],
        [1, 3, 7, None],
    ]
    assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()

    encoded_df = corpus_pipeline.encode_documents(spark, docs_df, data_dir)
    decoded_texts = dict(encoded_df.select("doc_id", decode(F.col("ids"))).collect())
    assert decoded_texts == {1: rows[0][1], 3: prose(3, 30), 7: "", None: prose(9, 30)}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_folder(spark, tmp_path, [])
    ).isEmpty()


def test_retains_most_sample_documents(spark, sample_data):
    encoded_df = corpus_pipeline.run(spark, str(sample_data / "sf0.001"))
    n_retained, all_round_trip = encoded_df.selectExpr(
        "count(DISTINCT doc_id)", "min(round_trips)"
    ).first()
    assert 140 < n_retained < 190 and all_round_trip
