"""Line-level boilerplate removal: a line that appears on many distinct sites is boilerplate.

Raw line frequency is a weak signal, since a single site may repeat its own content. An article copied in full by
many sites is not boilerplate either: removing its lines would lose every copy, whereas deduplication keeps one.
This module uses only native DataFrame operations and runs entirely in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaymill.llm.frames import column, packed, unpack_with_results
from assaymill.operators.joins import Lookup
from assaymill.sources.workspace import checkpoint, scratch_folder, stage

# Estimates within this many standard errors of the threshold are verified with an exact count.
_HLL_ERROR_SIGMAS = 6


def find_boilerplate_lines(
    lines: DataFrame,
    min_sites: int,
    precision: int = 10,
    carriers: Sequence[str] = ("site",),
) -> DataFrame:
    """Return the ``line`` hashes with at least ``min_sites`` distinct non-null hashes in every ``carriers`` column.

    HyperLogLog sketches with ``2 ** precision`` registers are merged per line, so even a line on every page of the
    corpus costs only one small sketch per task. Only lines whose estimate is near the threshold are counted exactly.
    ``sites`` is the minimum distinct count across ``carriers``: exact if ``is_exact``, otherwise estimated.
    """
    margin = 1 + min_sites * _HLL_ERROR_SIGMAS * 1.04 / math.sqrt(2**precision)
    estimate = F.array_min(
        F.array(
            *(
                F.hll_sketch_estimate(F.hll_sketch_agg(name, precision))
                for name in carriers
            )
        )
    )
    exact_count = F.array_min(F.array(*map(F.count_distinct, carriers)))
    estimates = lines.groupBy("line").agg(estimate.alias("sites"))
    candidates = checkpoint(estimates.filter(F.col("sites") >= min_sites - margin))
    is_above_margin = F.col("sites") >= min_sites + margin
    borderline_lookup = Lookup(
        candidates.filter(~is_above_margin).select("line"), ["line"]
    )
    borderline_counts = (
        borderline_lookup.join(lines, "left_semi")
        .groupBy("line")
        .agg(exact_count.alias("sites"))
    )
    confirmed = borderline_counts.filter(F.col("sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return confirmed.unionByName(
        candidates.filter(is_above_margin).withColumn("is_exact", F.lit(False))
    )


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 10,
    *,
    text: str = "text",
    site: str = "source",
    precision: int = 10,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites and in at least as many distinct texts.

    Texts are split on line feeds, and lines are compared by a 64-bit hash after trimming ASCII whitespace. Blank
    lines are always kept, and the remaining lines retain their original order and content.

    Returns every input row with its cleaned text, original line count ``n_lines`` and ``n_lines_removed``. These
    overwrite input columns of the same names. A null text stays null and has no lines; an empty text is one blank
    line; an all-boilerplate text becomes empty. Null sites are not counted, but their documents are still cleaned.
    Duplicate rows do not increase the site count and are cleaned identically. No ID column is required, and runtime
    is linear in text length. Empty input returns an empty result.
    """
    if min_sites < 2:
        raise ValueError("A line must be on at least two sites to be boilerplate.")
    text_col = column(text).cast("string")
    site_hash = F.when(column(site).isNotNull(), F.xxhash64(column(site)))
    packed_df = packed(documents, digest=F.unhex(F.sha2(text_col, 256)), site=site_hash)
    original = F.col("row")[text].cast("string")

    exploded = packed_df.select(
        "digest", "site", F.posexplode(F.split(original, "\n")).alias("number", "line")
    )
    trimmed = exploded.withColumn("line", F.btrim("line", F.lit(" \t\v\f\r"))).filter(
        "line <> ''"
    )
    with scratch_folder(documents.sparkSession, "lines") as staging_dir:
        lines = stage(trimmed.withColumn("line", F.xxhash64("line")), staging_dir)
        boilerplate_lines = find_boilerplate_lines(
            lines, min_sites, precision, carriers=("site", "digest")
        )
        line_lookup = Lookup(boilerplate_lines.select("line"), ["line"])
        removals = (
            line_lookup.join(lines, "left_semi")
            .groupBy("digest")
            .agg(F.collect_set("number").alias("doomed"))
        )
        removal_lookup = Lookup(removals, ["digest"])

    joined = removal_lookup.join(packed_df.drop("site"), "left").withColumn(
        "lines", F.split(original, "\n")
    )
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), doomed), number -> lines[number])"
    )
    result_columns = {
        text: F.when(F.col("doomed").isNull(), original).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        "n_lines": _array_size_or_zero("lines"),
        "n_lines_removed": _array_size_or_zero("doomed"),
    }
    return unpack_with_results(joined, result_columns)


def _array_size_or_zero(array_col: str) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("bigint")
