"""Corpus pipeline: filter, deduplicate, decontaminate and encode documents as sampled token ids.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

The corpus directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage
except the last preserves its input columns, including extra ones, and returns an empty DataFrame
for empty input. Texts are never truncated. Each stage's output is materialized in the shared
directory before the next stage starts.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.frames import read_corpus_table
from tallyhouse.llm.lines import drop_repeated_lines
from tallyhouse.llm.segmentation import sample_segmentations
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import drop_toxic, learn_lexicon, read_training_labels
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import staged, create_work_folder


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scored as toxic. Null texts, empty texts and duplicate rows are kept."""
    return drop_toxic(docs, learn_lexicon(docs, read_training_labels(spark, sf_dir)))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line spans, drop documents left empty and recompute ``n_chars``.

    Texts that were already null or empty are unchanged. Duplicate rows get the same result.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest id. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and sampled segmentation.

    A null or empty text produces a single row with no token ids.
    """
    return sample_segmentations(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages and write the result to ``output_dir`` or a scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = output_dir or str(create_work_folder(spark, "corpus"))
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in filter_stages:
            # Delete each stage's staged input as soon as its output is materialized.
            with stack.pop_all():
                docs = stack.enter_context(staged(spark, stage(spark, docs, sf_dir)))
        final_stage(spark, docs, sf_dir).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into sampled token ids."
    )
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus_dir, arguments.output_dir)
