"""Single-pass estimates for tables too large to aggregate exactly. Only small sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaymill.operators.distributions import unpivot_as_text
from assaymill.operators.quantiles import unpivot_finite

# 2^14 registers: a sketch of at most 16 KB with a standard error of 0.8%.
_REGISTER_BITS = 14


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute the exact ``value_count`` and approximate quantiles of the finite values per group and column.

    Each estimate is an input value whose rank is off by at most ``rank_error`` times the count.
    """
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    estimates_df = (
        unpivot_finite(df, columns, by)
        .groupBy(*by, "column_name")
        .agg(F.count("*").alias("value_count"), estimates.alias("_estimates"))
    )
    quantile_columns = {
        name: F.col("_estimates")[position] for position, name in enumerate(quantiles)
    }
    return estimates_df.withColumns(quantile_columns).drop("_estimates")


def approximate_distinct(df: DataFrame, column: str, by: str) -> DataFrame:
    """Compute the exact ``row_count`` and a distinct count ``estimate`` for ``column``, per group and overall.

    The overall row has ``is_total`` set. It merges the groups' HyperLogLog sketches, so a value that appears in
    several groups is counted once.
    """
    groups_df = df.groupBy(by).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(column, _REGISTER_BITS).alias("sketch"),
    )
    total_df = groups_df.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    rollup_df = groups_df.withColumn("is_total", F.lit(False)).unionByName(
        total_df.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
    return rollup_df.select(
        "is_total", by, "row_count", F.hll_sketch_estimate("sketch").alias("estimate")
    )


def frequent_values(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Return every value that makes up at least ``share`` of a column's non-null values, and none below ``share / 2``.

    The error in ``count_estimate`` is less than ``share / 4`` times the exact ``value_count``.
    """
    # A frequent-items sketch with m counters has an error below 3.5 / m of the total count.
    num_counters = math.ceil(3.5 * 4 / share)
    top_k_df = (
        unpivot_as_text(df, columns)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("value_count"),
            F.expr(
                f"approx_top_k(column_value, {math.ceil(2 / share)}, {num_counters})"
            ).alias("top"),
        )
    )
    candidates_df = top_k_df.select(
        "column_name",
        F.inline("top").alias("column_value", "count_estimate"),
        "value_count",
    )
    return candidates_df.filter(
        F.col("count_estimate") >= F.col("value_count") * (0.75 * share)
    )
