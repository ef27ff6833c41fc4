"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from assaymill.functions.columns import named, quoted
from assaymill.session import BROADCAST_BYTES, TASK_ROWS, shuffle_partitions
from assaymill.sources.workspace import checkpoint_with_metrics

# The sampling rate is chosen to yield about this many rows for the smallest possible hot key.
_SAMPLES_PER_HOT_KEY = 20


class Lookup:
    """A lookup table with few rows per key, for joining to a large table whose keys may be skewed.

    The table is computed once and checkpointed. If its estimated size is within ``BROADCAST_BYTES``, it is
    broadcast to avoid shuffling the large side. Otherwise both sides are shuffled, and the large side's hot keys
    are salted across tasks. Joins are null-safe: as in ``groupBy``, null keys are equal.

    ``metrics`` are SQL aggregates over the table, computed without an extra pass. Their values are stored in
    ``self.metrics`` along with the ``rows`` count.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **metrics: str) -> None:
        self.keys = list(keys)
        self.table, self.metrics = checkpoint_with_metrics(
            table, bytes=f"sum({_estimate_row_bytes(table)})", **metrics
        )

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` (the left side) to the lookup table. ``how`` is inner, left, left_semi or left_anti."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot serve a {how} join.")
        if self.is_small():
            return _null_safe_join(facts, self.table.hint("broadcast"), self.keys, how)
        hot = HotKeys(facts, None, self.keys)
        salted = hot.dealt(facts, "left")
        replicated = hot.dealt(self.table, "right")
        return _null_safe_join(
            salted, replicated.hint("merge"), [*self.keys, *hot.columns], how
        ).drop(*hot.columns)

    def is_small(self) -> bool:
        return (self.metrics["bytes"] or 0) <= BROADCAST_BYTES.of(
            self.table.sparkSession
        )


class HotKeys:
    """Detects and salts any number of hot keys: those whose join output exceeds ``TASK_ROWS`` rows.

    Each side's rows for a hot key are split into salt buckets, sized so that a pair of buckets produces about
    that many rows. Counts are estimated by sampling ``left`` and ``right``, which may be the join inputs or
    their source tables. If ``right`` is None, that side is assumed to have few rows per key.
    """

    def __init__(
        self, left: DataFrame, right: DataFrame | None, keys: Sequence[str]
    ) -> None:
        self._hash = f"xxhash64({', '.join(f'string({key})' for key in keys)}) AS _hot"
        max_pairs = TASK_ROWS.of(left.sparkSession)
        bucket_rows = math.sqrt(max_pairs)
        rate = min(
            1.0, _SAMPLES_PER_HOT_KEY / (max_pairs if right is None else bucket_rows)
        )
        sampled = union_all(
            df.select(*keys)
            .sample(rate, seed=0)
            .selectExpr(self._hash, f"{is_left} AS is_left")
            for df, is_left in ((left, True), (right, False))
            if df is not None
        )
        sides = {"left": "is_left", "right": "NOT is_left"}
        sizes = {
            f"{side}_rows": f"greatest(count_if({predicate}) / {rate}D, 1)"
            for side, predicate in sides.items()
        }
        bucket_exprs = named(
            _left_heaps=f"ceil(left_rows / greatest({bucket_rows}D, {max_pairs} / right_rows))",
            _right_heaps=f"ceil(right_rows / greatest({bucket_rows}D, {max_pairs} / left_rows))",
        )
        bucket_counts = (
            sampled.groupBy("_hot").agg(*named(**sizes)).select("_hot", *bucket_exprs)
        )
        self._heaps = Lookup(
            bucket_counts.filter("_left_heaps > 1 OR _right_heaps > 1"), ["_hot"]
        )
        # Salt columns added by ``dealt``, to be used as additional join keys.
        self.columns = ["_meeting", "_task"] if self._heaps.metrics["rows"] else []

    def dealt(self, df: DataFrame, side: str) -> DataFrame:
        """Salt the left or right ``side``, replicating each row once per salt bucket of the other side."""
        if not self.columns:
            return df
        counts = self._heaps.table.hint(
            "broadcast" if self._heaps.is_small() else "merge"
        )
        joined = (
            df.selectExpr("*", self._hash)
            .join(counts, "_hot", "left")
            .fillna(1, ["_left_heaps", "_right_heaps"])
        )
        other_side = "right" if side == "left" else "left"
        num_partitions = shuffle_partitions(df.sparkSession)
        # Unlike ``rand``, hashing the row and its partition ID gives the same salt when a task is retried.
        row_hash = (
            f"xxhash64(spark_partition_id(), {', '.join(map(quoted, df.columns))})"
        )
        salted = joined.selectExpr("*", f"pmod({row_hash}, _{side}_heaps) AS _{side}")
        salted = salted.selectExpr(
            "*", f"explode(sequence(0, _{other_side}_heaps - 1)) AS _{other_side}"
        )
        salt = "_left * _right_heaps + _right"
        salt_cols = named(
            _meeting=salt,
            _task=f"int(pmod(_hot % {num_partitions} + {salt}, {num_partitions}))",
        )
        # Repartition explicitly: AQE sizes partitions by join input bytes and would otherwise coalesce them.
        return salted.select(*map(quoted, df.columns), *salt_cols).repartitionById(
            num_partitions, "_task"
        )


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the input and have few rows per key.

    Without the hint, Spark may broadcast a side based on compressed file sizes, which can be a 10x underestimate.
    """
    return left.join(right.hint("merge"), list(keys), how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Inner join with salting for keys that are skewed on either or both sides. Get ``hot`` from ``hot_key_salts``."""
    return shuffle_join(
        hot.dealt(left, "left"), hot.dealt(right, "right"), [*keys, *hot.columns]
    ).drop(*hot.columns)


def hot_key_salts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the hot keys of an inner join, ignoring null keys as they never match. Scans the key columns once."""
    return HotKeys(
        left.dropna(subset=list(keys)), right.dropna(subset=list(keys)), keys
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    position: str,
    tolerance: int,
) -> DataFrame:
    """Join on ``keys`` where the integer ``position`` differs by at most ``tolerance``, then drop that column.

    Positions are binned with a width of twice the tolerance, and each right row is joined only to the two bins
    that can contain a match. This avoids comparing distant rows that share a key.
    """

    def bin_start(offset: int) -> str:
        return f"{position} + {offset} - pmod({position} + {offset}, {2 * tolerance})"

    left_binned = left.selectExpr("*", f"{bin_start(0)} AS _stretch").withColumnRenamed(
        position, "_position"
    )
    right_binned = right.selectExpr(
        "*",
        f"explode(array({bin_start(-tolerance)}, {bin_start(tolerance)})) AS _stretch",
    )
    candidates = salted_join(
        left_binned, right_binned, [*keys, "_stretch"], hot_key_salts(left, right, keys)
    )
    return candidates.filter(f"abs(_position - {position}) <= {tolerance}").drop(
        "_stretch", "_position", position
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _null_safe_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    aliases = {key: f"_key{i}" for i, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return facts.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _estimate_row_bytes(df: DataFrame) -> str:
    """Return a SQL expression that estimates a row's size in bytes in a hash table."""
    non_numeric_cols = [
        quoted(field.name)
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    lengths = [
        f"coalesce(octet_length(string({name})), 0)" for name in non_numeric_cols
    ]
    return " + ".join([f"{32 + 8 * len(df.columns)}L", *lengths])
