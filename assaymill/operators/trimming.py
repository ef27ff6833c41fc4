"""Iterative outlier trimming to find the normal range of each group."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assaymill.functions.columns import named
from assaymill.operators.cleaning import with_expressions
from assaymill.operators.joins import Lookup
from assaymill.operators.ordered import running_totals
from assaymill.operators.outliers import (
    IQR_MULTIPLIER,
    FENCE_TOLERANCE,
    QUARTILES,
    with_outlier_side,
)
from assaymill.operators.quantiles import (
    unpivot_finite,
    contains_quantile,
    holds_rank,
    quantile_position,
)
from assaymill.session import TASK_ROWS
from assaymill.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    new_temp_path,
    stage,
)

# A (value, count) pair takes 16 bytes, so this many fit in the memory of a typical row: 32 MB per task by default.
_VALUES_PER_ROW = 8
_TRIM_STATS_SCHEMA = "rounds int, kept_count bigint, removed_count bigint, range_low double, range_high double"


def trim_outliers(df: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Remove each group's outliers and recompute its fences, repeating until no outliers remain.

    Returns ``by``, the number of ``rounds`` that removed values, ``kept_count``, ``removed_count``, and the
    ``range_low`` and ``range_high`` of the retained values. The input is first aggregated to value counts. Groups
    whose counts fit the per-task limit are trimmed in a single task, and larger groups across the cluster.
    """
    limit = _VALUES_PER_ROW * TASK_ROWS.of(df.sparkSession)
    values_df = unpivot_finite(df, [measure], by)
    counts_df, metrics = checkpoint_with_metrics(
        values_df.groupBy(*by, "value").agg(*named(size="count(*)"))
    )
    if metrics["rows"] <= limit:
        return _trim_in_tasks(counts_df, by)
    large_groups = Lookup(counts_df.groupBy(*by).count().filter(f"count > {limit}"), by)
    trimmed_df = _trim_in_tasks(large_groups.join(counts_df, "left_anti"), by)
    if large_groups.metrics["rows"]:
        trimmed_df = trimmed_df.unionByName(
            _trim_distributed(large_groups.join(counts_df, "left_semi"), by)
        )
    return trimmed_df


def _trim_in_tasks(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    def trim_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        values = group["value"].to_numpy()
        rank_offsets = np.concatenate([[0], np.cumsum(group["size"].to_numpy())])
        start, stop, rounds = 0, len(values), 0
        while True:
            positions = np.array(list(QUARTILES.values())) * (
                rank_offsets[stop] - rank_offsets[start] - 1
            )
            ranks = rank_offsets[start] + np.array(
                [np.floor(positions), np.ceil(positions)], dtype=np.int64
            )
            lower, upper = values[
                np.searchsorted(rank_offsets, ranks, side="right") - 1
            ]
            q1, q3 = lower + (upper - lower) * (positions % 1)
            fence_offset = (q3 - q1) * IQR_MULTIPLIER
            new_start = max(
                start,
                np.searchsorted(
                    values, q1 - fence_offset - FENCE_TOLERANCE, side="left"
                ),
            )
            new_stop = min(
                stop,
                np.searchsorted(
                    values, q3 + fence_offset + FENCE_TOLERANCE, side="right"
                ),
            )
            if (new_start, new_stop) == (start, stop):
                break
            start = new_start
            stop = new_stop
            rounds = rounds + 1
        kept_count = rank_offsets[stop] - rank_offsets[start]
        stats = {
            "rounds": np.int32(rounds),
            "kept_count": kept_count,
            "removed_count": rank_offsets[-1] - kept_count,
            "range_low": values[start],
            "range_high": values[stop - 1],
        }
        return pa.table(
            {key: group[key][:1] for key in by}
            | {name: [value] for name, value in stats.items()}
        )

    return counts_df.groupBy(*by).applyInArrow(
        trim_group, f"{counts_df.select(*by).schema.toDDL()}, {_TRIM_STATS_SCHEMA}"
    )


def _trim_distributed(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Trim across the cluster. Inliers are contiguous, so values are ranked once and each round only moves the bounds."""
    totals_df = running_totals(counts_df, by, "value", ["size"])
    ranked_df = checkpoint(
        totals_df.selectExpr(
            *by, "value", "size", "total_size", "running_size - size AS before"
        )
    )
    ranges = _inlier_ranges(
        ranked_df.selectExpr("*", "0 AS rounds", "string(NULL) AS side"), by
    )
    while True:
        inliers_df = ranges.join(ranked_df).filter(
            "range_low <= value AND value <= range_high"
        )
        reranked_df = with_expressions(
            inliers_df, {"before": "before - first_rank", "value_count": "kept_count"}
        )
        ranges = _inlier_ranges(
            with_outlier_side(inliers_df, _quartiles(reranked_df, by)), by
        )
        if not ranges.metrics["shrunk"]:
            return ranges.table.drop("first_rank", "shrunk")


def _quartiles(ranked_df: DataFrame, by: Sequence[str]) -> Lookup:
    def interpolate_quantile(probability: float) -> str:
        position = quantile_position(probability)
        lower, upper = (
            f"min(value) FILTER (WHERE {holds_rank(f'{round_fn}({position})')})"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({position} % 1)"

    grouped = ranked_df.filter(contains_quantile(QUARTILES.values())).groupBy(
        *by, "value_count"
    )
    return Lookup(
        grouped.agg(
            *named(**{name: interpolate_quantile(p) for name, p in QUARTILES.items()})
        ),
        by,
    )


def _inlier_ranges(labeled_df: DataFrame, by: Sequence[str]) -> Lookup:
    inlier_filter = "FILTER (WHERE side IS NULL)"
    aggregates = named(
        rounds="max(rounds) + int(count(side) > 0)",
        kept_count=f"sum(size) {inlier_filter}",
        removed_count=f"max(total_size) - sum(size) {inlier_filter}",
        range_low=f"min(value) {inlier_filter}",
        range_high=f"max(value) {inlier_filter}",
        first_rank=f"min(before) {inlier_filter}",
        shrunk="count(side) > 0",
    )
    ranges_df = stage(
        labeled_df.groupBy(*by).agg(*aggregates),
        new_temp_path(labeled_df.sparkSession, "ranges"),
    )
    return Lookup(ranges_df, by, shrunk="count_if(shrunk)")
