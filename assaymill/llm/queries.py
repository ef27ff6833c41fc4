"""Queries that run the corpus operators with production settings, each on a full table in a corpus directory.

The directory contains ``<name>.parquet`` for documents, labels, benchmark, pages and embeddings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.functions.columns import named
from assaymill.llm.boilerplate import remove_boilerplate
from assaymill.llm.decontamination import find_contamination
from assaymill.llm.extraction import extract_main_text, fit_content_model
from assaymill.llm.languages import fit_language_model, identify_languages
from assaymill.llm.mixing import schedule_documents, word_count
from assaymill.llm.near_duplicates import JaccardJoin
from assaymill.llm.neighbours import VectorIndex
from assaymill.llm.passages import remove_repeated_passages
from assaymill.llm.quality import document_statistics, fit_quality_model, with_labels
from assaymill.operators.ordered import running_totals
from assaymill.session import ensure_parallelism
from assaymill.sources.tables import table_path
from assaymill.sources.workspace import checkpoint

# Minimum predicted probability for a document to be classified as high quality.
QUALITY_CUTOFF = 0.3
# The training mix is 1.5 times the corpus size, with at most two epochs per source.
MIX_VOLUME, MIX_EPOCHS = 1.5, 2
# Mean sampling weights, assigned round-robin to the sorted sources.
MIX_WEIGHTS = (3, 1, 2)


def read_corpus(
    spark: SparkSession, corpus_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table (all by default), with enough partitions to use every core."""
    return ensure_parallelism(
        spark.read.parquet(table_path(corpus_dir, table_name)).select(*columns or "*")
    )


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold by hashing ``doc_id``, for train/test splits."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def quality_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the 80% training split of the labels. The rest are held out to evaluate the classifier."""
    return spark.read.parquet(table_path(corpus_dir, "labels")).filter(
        assign_fold(5) != 0
    )


def source_schedules(documents: DataFrame) -> DataFrame:
    """Build a linear weight schedule for each source that starts at 1 and averages to its ``MIX_WEIGHTS`` entry.

    Weights are assigned round-robin to sources in code point order, nulls last.
    """
    sources = documents.selectExpr(
        "source", "struct(isnull(source), source) AS name", "1 AS one"
    ).distinct()
    mean_weight = F.get(
        F.lit(list(MIX_WEIGHTS)),
        ((F.col("running_one") - 1) % len(MIX_WEIGHTS)).cast("int"),
    )
    weights = F.array(F.lit(1), 2 * mean_weight - 1).alias("weights")
    return running_totals(sources, [], "name", ["one"]).select("source", weights)


def curriculum_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by its first position in the training mix."""
    documents = read_corpus(spark, corpus_dir, "documents", "doc_id", "source", "text")
    word_counts = checkpoint(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    scheduled = schedule_documents(
        word_counts, source_schedules(word_counts), MIX_VOLUME, MIX_EPOCHS
    )
    position_cols = named(
        first_position="array_min(positions)", last_position="array_max(positions)"
    )
    mix = scheduled.select(
        "doc_id", "size", "source_size", "target", "taken", "source", *position_cols
    )
    return mix.orderBy(F.asc_nulls_last("first_position"), "source", "doc_id")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are excluded from training and marked held out."""
    is_held_out = assign_fold(3).eqNullSafe(1)
    model = fit_language_model(
        spark.read.parquet(table_path(corpus_dir, "documents")).filter(
            assign_fold(3) != 1
        )
    )
    predictions = identify_languages(
        read_corpus(spark, corpus_dir, "documents", "doc_id", "text"), model
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 100-byte passages that occur earlier in the corpus and summarize the result for each document."""
    cleaned = remove_repeated_passages(
        spark.read.parquet(table_path(corpus_dir, "documents")), 100
    )
    summary_cols = named(n_spans="bigint(size(spans))", kept_sha256="sha2(kept, 256)")
    return cleaned.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = spark.read.parquet(table_path(corpus_dir, "embeddings"))
    return VectorIndex(embeddings).nearest(embeddings.filter("vec_id % 20 = 0"), k=20)


def cross_site_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in at least ten sources and at least ten distinct texts."""
    documents = read_corpus(spark, corpus_dir, "documents", "doc_id", "source", "text")
    return remove_boilerplate(documents).select(
        "doc_id", "text", "n_lines", "n_lines_removed"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. Held-out labels are excluded from training."""
    documents = read_corpus(spark, corpus_dir, "documents", "doc_id", "text")
    doc_stats = checkpoint(
        documents.select("doc_id", document_statistics("text").alias("statistics"))
    )
    model = fit_quality_model(
        with_labels(doc_stats, quality_training_labels(spark, corpus_dir))
    )
    score = model.score(F.col("statistics")).alias("score")
    scored = doc_stats.select(
        "doc_id", assign_fold(5).eqNullSafe(0).alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_CUTOFF).cast("int")
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page, using a model trained on the pages that have article markup."""
    model = fit_content_model(spark.read.parquet(table_path(corpus_dir, "pages")))
    pages = read_corpus(spark, corpus_dir, "pages", "page_id", "url", "html")
    return extract_main_text(pages, model).select("page_id", "url", "text", "n_chars")


def benchmark_overlaps(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram, and summarize the matching items."""
    documents = read_corpus(spark, corpus_dir, "documents", "doc_id", "text")
    contamination = find_contamination(
        documents, spark.read.parquet(table_path(corpus_dir, "benchmark")), 10
    )
    summary_cols = named(
        n_hit="bigint(size(hit_words))",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return contamination.select("doc_id", "n_words", *summary_cols, "contaminated")


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin().classes(
        read_corpus(spark, corpus_dir, "documents", "doc_id", "text")
    )
