"""Curriculum-based data mixing, where each source's weight can vary over training.

Training time is normalized to [0, 1]. The integral of a source's weight schedule determines its share of the token
budget, and the cumulative integral gives how much of that share should be consumed by a given time. Inverting the
cumulative integral assigns each document a position in time, and sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaymill.functions.columns import named
from assaymill.llm.arrays import split_words
from assaymill.llm.frames import column, packed, map_texts, unpack_with_results
from assaymill.operators.joins import Lookup
from assaymill.session import shuffle_partitions
from assaymill.sources.workspace import checkpoint

_SLICES_PER_TASK = 4


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return map_texts(
        lambda texts: pa.array(np.diff(split_words(texts).offsets)), "bigint", text
    )


def schedule_documents(
    documents: DataFrame,
    schedules: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    *,
    key: Sequence[str] = ("doc_id",),
    source: str = "source",
    size: str = "size",
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled and at which training positions.

    ``schedules`` holds each ``source`` and its ``weights`` at evenly spaced times in [0, 1], linearly interpolated.
    The token budget is ``volume`` times the corpus size, split across sources by mean weight. Each source is capped
    at ``max_epochs`` epochs, and any shortfall is redistributed to the others. Documents are shuffled within a source
    by ``key`` and ``seed``. They are never split, so a source misses its target by at most half a document.

    Returns every row with ``source_size``, its source's ``target``, the total size ``taken`` from the document, and
    the ``positions`` of its repeats. These overwrite input columns with the same names.

    Null is treated as a regular source. A source with no schedule or no positive weight has target 0. Null, negative
    and non-finite weights count as 0, and if a source has multiple schedules, the greatest is used. Documents with a
    null or non-positive size are never sampled. Duplicate rows count as separate documents; rows with the same key
    and size are interchangeable. Empty input returns an empty result.
    """
    if volume < 0 or max_epochs <= 0:
        raise ValueError(
            "The volume must not be negative, and max_epochs must be positive."
        )
    num_partitions = shuffle_partitions(documents.sparkSession)
    packed_df = packed(
        documents,
        source=column(source),
        size=F.greatest(column(size).cast("bigint"), F.lit(0)),
        turn=F.xxhash64(F.lit(seed), *map(column, [*key, size])),
    )
    # The "turn" hash is uniform, so its high bits split even the largest source into balanced, contiguous slices.
    packed_df = packed_df.withColumn(
        "slice",
        F.shiftright("turn", 64 - (_SLICES_PER_TASK * num_partitions).bit_length()),
    )
    slice_sizes = checkpoint(
        packed_df.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    )
    source_sizes = slice_sizes.groupBy("source").agg(
        F.sum("slice_size").alias("source_size")
    )
    source_schedules = Lookup(_integrate_schedules(schedules), ["source"]).join(
        source_sizes, "left"
    )
    budget_lookup = Lookup(
        _allocate_token_budget(checkpoint(source_schedules), volume, max_epochs),
        ["source"],
    )

    slice_offset = F.sum("slice_size").over(
        Window.partitionBy("source").orderBy("slice")
    ) - F.col("slice_size")
    offset_lookup = Lookup(
        slice_sizes.select("source", "slice", slice_offset.alias("offset")),
        ["source", "slice"],
    )
    slice_window = (
        Window.partitionBy("source", "slice")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = budget_lookup.join(offset_lookup.join(packed_df)).repartition(
        num_partitions, "source", "slice"
    )
    joined_df = joined_df.withColumn(
        "middle", F.col("offset") + F.sum("size").over(slice_window) - F.col("size") / 2
    )

    num_repeats = (
        "if(size > 0 AND middle <= target, int((target - middle) / source_size) + 1, 0)"
    )
    progress = "least((epoch * source_size + middle) / target, 1D)"
    target_areas = f"transform(array_repeat(0, {num_repeats}), (_, epoch) -> {progress} * element_at(areas, -1))"
    result_columns = {
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "taken": F.expr(f"size * {num_repeats}"),
        "positions": F.expr(
            f"transform({target_areas}, area -> {_time_at_area('area')})"
        ),
    }
    return unpack_with_results(joined_df, result_columns)


def build_training_order(
    scheduled_df: DataFrame, tiebreakers: Sequence[str] = ("source",)
) -> DataFrame:
    """Explode scheduled documents into one row per repeat, with a zero-based ``epoch``, sorted by ``position``.

    Only documents from different sources can share a position, so the source is a sufficient tiebreaker.
    """
    packed_df = packed(scheduled_df, positions=F.col("positions"))
    exploded_df = packed_df.select(
        "row", F.posexplode("positions").alias("epoch", "position")
    )
    result_df = unpack_with_results(
        exploded_df, {"epoch": F.col("epoch"), "position": F.col("position")}
    )
    return result_df.drop("source_size", "target", "taken", "positions").orderBy(
        "position", *map(column, tiebreakers)
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's ``weights`` (at least two), cumulative trapezoidal ``areas`` and mean ``weight``."""
    clean_weights = "transform(CAST(weights AS array<double>), w -> if(w > 0 AND w < double('inf'), w, 0D))"
    weights_df = (
        schedules.filter("size(weights) > 0")
        .groupBy("source")
        .agg(*named(weights=f"max({clean_weights})"))
    )
    trapezoid = "(sums, k) -> array_append(sums, element_at(sums, -1) + (weights[k - 1] + weights[k]) / 2)"
    return (
        weights_df.withColumn(
            "weights",
            F.expr("if(size(weights) = 1, concat(weights, weights), weights)"),
        )
        .withColumn(
            "areas",
            F.expr(
                f"aggregate(sequence(1, size(weights) - 1), array(0D), {trapezoid})"
            ),
        )
        .withColumn("weight", F.expr("element_at(areas, -1) / (size(weights) - 1)"))
    )


def _time_at_area(area: str) -> str:
    """Build SQL that solves a quadratic for the earliest time the schedule's integral reaches ``area`` (> 0)."""
    segment = f"(size(filter(areas, reached -> reached < {area})) - 1)"
    remainder = f"({area} - areas[{segment}])"
    start = f"weights[{segment}]"
    end = f"weights[{segment} + 1]"
    weight_at_time = (
        f"sqrt(greatest({start} * {start} + 2 * ({end} - {start}) * {remainder}, 0D))"
    )
    return f"({segment} + least(2 * {remainder} / ({start} + {weight_at_time}), 1D)) / (size(weights) - 1)"


def _allocate_token_budget(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate the token budget across sources by water-filling. Each iteration collects one row to the driver."""
    weight = F.coalesce("weight", F.lit(0.0))
    capacity = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= capacity
        remaining_budget, remaining_weight = sources.agg(
            F.sum("source_size") * float(volume)
            - F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not remaining_weight
            or remaining_budget / remaining_weight <= tokens_per_weight * (1 + 1e-12)
        ):
            return sources.withColumn(
                "target", F.least(weight * tokens_per_weight, capacity)
            ).drop("weight")
        tokens_per_weight = remaining_budget / remaining_weight
