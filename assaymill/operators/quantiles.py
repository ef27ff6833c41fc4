"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all values of a group in one task. Here, each group starts as a single value range.
While the ranges are large, each pass splits them into bins, counts the values per bin, and keeps only the bins that
contain a target rank. ``percentile`` then runs on the remaining values, plus weighted placeholders for the rest.

Only counts are shuffled, and each pass narrows a range by a factor of about 4,000. Small groups therefore take
two scans, and a trillion values take about five.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from assaymill.functions.columns import named, quoted
from assaymill.functions.numbers import is_finite
from assaymill.operators.cleaning import with_expressions
from assaymill.operators.joins import Lookup
from assaymill.session import TASK_ROWS

_BINS = 4096
# A range covers ``size`` values from ``low`` to ``high``, at offset ``before`` in the ``value_count`` sorted values.
_RANGE_AGGREGATES = {"low": "min(value)", "high": "max(value)", "size": "sum(weight)"}


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric ``columns`` to long format: ``id_columns``, ``column_name`` and ``value`` as a double."""
    if not columns:
        return df.selectExpr(
            *id_columns, "string(NULL) AS column_name", "double(NULL) AS value"
        ).limit(0)
    value_columns = named(**{name: f"double({quoted(name)})" for name in columns})
    return df.unpivot(list(id_columns), value_columns, "column_name", "value")


def unpivot_finite(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply ``unpivot_numeric`` and drop null, NaN and infinite values."""
    return unpivot_numeric(df, columns, id_columns).filter(is_finite("value"))


def exact_quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Group by ``keys`` and return ``value_count`` plus one column for each of the named ``quantiles``.

    ``values_df`` must have a finite ``value`` column. ``weight`` optionally names a frequency column. The p-quantile
    of n sorted values lies at the zero-based position p * (n - 1), interpolated linearly.
    """
    weighted_df = values_df.selectExpr(
        *keys, "value", f"bigint({weight or 1}) AS weight"
    )
    probabilities_sql = ", ".join(
        f"{probability}D" for probability in quantiles.values()
    )
    aggregates = named(
        value_count="sum(weight)",
        quantiles=f"percentile(value, array({probabilities_sql}), weight)",
    )
    quantiles_df = (
        _compress_values(weighted_df, keys, quantiles.values())
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return quantiles_df.selectExpr(
        *keys,
        "value_count",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(quantiles)),
    )


def quantile_position(probability: float) -> str:
    return f"((value_count - 1) * {probability}D)"


def holds_rank(rank: str) -> str:
    """Return a SQL predicate for whether a range contains the value at the zero-based ``rank``."""
    return f"(before <= {rank} AND {rank} < before + size)"


def contains_quantile(probabilities: Iterable[float]) -> str:
    """Return a SQL predicate for whether a range contains a value needed to interpolate any of the quantiles."""
    ranks = [
        f"{round_fn}({quantile_position(p)})"
        for p in probabilities
        for round_fn in ("floor", "ceil")
    ]
    return " OR ".join(map(holds_rank, ranks))


def _compress_values(
    values_df: DataFrame, keys: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Reduce each group to a small set of distinct weighted values that preserves the requested quantiles."""
    limit = TASK_ROWS.of(values_df.sparkSession)
    quantile_filter = contains_quantile(probabilities)
    large_range_size = (
        f"sum(if(size > {min(limit, 4 * _BINS)} AND low < high, size, 0))"
    )
    groups_df = values_df.groupBy(*keys).agg(
        *named(**_RANGE_AGGREGATES, before="0", value_count="sum(weight)")
    )
    ranges = Lookup(groups_df, keys, crowded=large_range_size)
    compressed_df = values_df
    while (ranges.metrics["crowded"] or 0) > limit:
        ranges = Lookup(
            _split_ranges(_filter_to_ranges(values_df, ranges), keys).filter(
                quantile_filter
            ),
            keys,
            crowded=large_range_size,
        )
        compressed_df = (
            _filter_to_ranges(values_df, ranges)
            .select(values_df.columns)
            .union(_boundary_placeholders(ranges))
        )
    return compressed_df


def _filter_to_ranges(values_df: DataFrame, ranges: Lookup) -> DataFrame:
    return ranges.join(values_df).filter("low <= value AND value <= high")


def _split_ranges(in_range_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each range into bins. Operands are halved so that subtracting very large doubles cannot overflow."""
    bin_number = f"coalesce(floor(try_divide(value / 2 - low / 2, high / 2 - low / 2) * {_BINS}), value)"
    bins_df = in_range_df.groupBy(
        *keys, "value_count", "before", *named(bin=bin_number)
    ).agg(*named(**_RANGE_AGGREGATES))
    cumulative_size = (
        f"sum(size) OVER (PARTITION BY {', '.join(keys)}, before ORDER BY bin)"
    )
    return with_expressions(
        bins_df, {"before": f"before + {cumulative_size} - size"}
    ).drop("bin")


def _boundary_placeholders(ranges: Lookup) -> DataFrame:
    """Represent values outside the ranges as weighted placeholders at the range boundaries, preserving ranks."""
    window = f"OVER (PARTITION BY {', '.join(ranges.keys)} ORDER BY before)"
    gaps_df = ranges.table.selectExpr(
        "*",
        f"before - lag(before + size, 1, 0) {window} AS gap_below",
        f"if(lead(before) {window} IS NULL, value_count - before - size, 0) AS gap_above",
    )
    return gaps_df.selectExpr(
        *ranges.keys, "stack(2, low, gap_below, high, gap_above) AS (value, weight)"
    )
