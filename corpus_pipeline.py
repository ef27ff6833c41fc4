"""Build a training stream from raw documents: filter, clean, deduplicate, decontaminate and mix.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER

Each stage takes the session, the previous stage's output and the corpus table directory. All stages except the
last preserve the input columns, and all of them accept empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.llm.boilerplate import remove_boilerplate
from assaymill.llm.decontamination import find_contamination
from assaymill.llm.frames import packed, unpack_with_results
from assaymill.llm.mixing import schedule_documents, build_training_order, word_count
from assaymill.llm.near_duplicates import JaccardJoin
from assaymill.llm.quality import document_statistics, fit_quality_model, with_labels
from assaymill.llm.queries import (
    MIX_EPOCHS,
    MIX_VOLUME,
    QUALITY_CUTOFF,
    quality_training_labels,
    read_corpus,
    source_schedules,
)
from assaymill.session import build_session, ensure_parallelism
from assaymill.sources.tables import table_path
from assaymill.sources.workspace import new_temp_path, scratch_folder, stage

_HAS_WORDS = r"text RLIKE r'\S'"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is scored as an empty string.

    The classifier is trained on the stored corpus rather than ``docs``, because the labels refer to that corpus.
    """
    corpus = read_corpus(spark, sf_dir, "documents", "doc_id", "text")
    labelled = with_labels(corpus, quality_training_labels(spark, sf_dir))
    model = fit_quality_model(
        labelled.withColumn("statistics", document_statistics("text"))
    )
    return ensure_parallelism(docs).filter(
        model.score(document_statistics("text")) >= QUALITY_CUTOFF
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove cross-site boilerplate lines and drop documents this leaves blank. Those without any are unchanged."""
    cleaned = remove_boilerplate(
        packed(docs, text=F.col("text"), source=F.col("source"))
    )
    filtered = cleaned.filter(f"n_lines_removed = 0 OR {_HAS_WORDS}")
    n_chars = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_with_results(filtered, {"text": F.col("text"), "n_chars": n_chars})


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates. Documents without words are always kept."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return unpack_with_results(
        find_contamination(packed(docs, text=F.col("text")), benchmark).filter(
            "NOT contaminated"
        ),
        {},
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training stream, with one row per document occurrence.

    Adds or overwrites ``size`` (word count), ``epoch`` and ``position``. Documents without words are excluded.
    """
    docs_with_size = docs.withColumn("size", word_count("text"))
    scheduled = schedule_documents(
        docs_with_size,
        source_schedules(docs),
        MIX_VOLUME,
        MIX_EPOCHS,
        key=("doc_id", "text"),
    )
    return build_training_order(scheduled)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Write the training stream to ``output`` and return it. ``output`` must not exist yet, and defaults to a new
    path under the checkpoint directory.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *cleaning_stages, (_, mix_fn) = STAGES
    with scratch_folder(spark, "corpus") as staging_dir:
        for name, stage_fn in cleaning_stages:
            docs = stage(stage_fn(spark, docs, sf_dir), f"{staging_dir}/{name}")
        return stage(
            mix_fn(spark, docs, sf_dir),
            output or new_temp_path(spark, "training-stream"),
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder of corpus tables into a training stream."
    )
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
