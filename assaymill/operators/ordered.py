"""Skew-resistant running totals and lag over groups of any size.

A window function sorts each group in a single task. These operators first range-partition the rows into evenly
sized slices, so a large group spans many slices. Windows are evaluated within each slice, and only one or two
rows per slice are needed to carry results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaymill.functions.columns import named
from assaymill.operators.joins import Lookup
from assaymill.session import shuffle_partitions
from assaymill.sources.workspace import checkpoint


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    partitioned = df.repartitionByRange(shuffle_partitions(df.sparkSession), *order)
    return partitioned.withColumn("_slice", F.spark_partition_id())


def _repartition_by_index(df: DataFrame, index_col: str) -> DataFrame:
    """Repartition by ID for a window over ``index_col``. Hash partitioning would distribute the slices unevenly."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), index_col)


def running_totals(
    df: DataFrame, keys: Sequence[str], order: str, amounts: Sequence[str]
) -> DataFrame:
    """Add ``running_<amount>`` (including the current row) and the group's ``total_<amount>`` for each amount.

    ``order`` must be unique within a group and amounts must be non-null. With no ``keys`` the table is one group.
    """
    # Range boundaries are sampled, so checkpoint to ensure both downstream branches see the same slices.
    sliced = checkpoint(_range_partition(df, [*keys, order]))
    slice_keys = [*keys, "_slice"]
    slice_sums = sliced.groupBy(*slice_keys).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    running_window = Window.partitionBy(*keys).orderBy("_slice")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = slice_sums.select(
        *slice_keys,
        *(
            (F.sum(name).over(running_window) - F.col(name)).alias(f"running_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(total_window).alias(f"total_{name}") for name in amounts),
    )
    slice_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(slice_window)
        for name in amounts
    }
    return (
        _repartition_by_index(Lookup(offsets, slice_keys).join(sliced), "_slice")
        .withColumns(running)
        .drop("_slice")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row in the group, or null for the first row.

    ``order`` must be unique within a group.
    """
    row = F.struct(*columns)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    lagged = _repartition_by_index(
        _range_partition(df, [*keys, *order]), "_slice"
    ).withColumns(
        {
            "previous": F.lag(row).over(slice_window),
            "_has_next": F.lead(F.lit(True), default=False).over(slice_window),
        }
    )
    # Route a group's first and last rows from every slice to one partition; interior rows stay in their slices.
    target = (
        f"pmod(hash({', '.join(keys) or 0}), {shuffle_partitions(df.sparkSession)})"
    )
    routed = lagged.select(
        "*",
        *named(
            _inner="isnotnull(previous) AND _has_next",
            _task=f"if(_inner, _slice, {target})",
        ),
    )
    boundary_lag = F.lag(row).over(
        Window.partitionBy(*keys, "_inner", "_task").orderBy(*order)
    )
    result = _repartition_by_index(routed, "_task").withColumn(
        "previous", F.coalesce("previous", boundary_lag)
    )
    return result.select(*df.columns, "previous")
