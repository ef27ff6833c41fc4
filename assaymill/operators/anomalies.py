"""Anomaly detection with isolation forests, for a whole table or per group.

Spark samples a bounded training set per forest, each forest is trained in a single task, and scoring is
distributed. Sampling is based on row hashes, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from assaymill.functions.columns import named, quoted
from assaymill.functions.numbers import finite_or_null
from assaymill.operators import isolation_trees
from assaymill.operators.isolation_trees import Forest
from assaymill.operators.joins import Lookup
from assaymill.operators.quantiles import exact_quantiles, unpivot_numeric
from assaymill.session import TASK_ROWS, shuffle_partitions, ensure_parallelism
from assaymill.sources.versioned import VersionedTable
from assaymill.sources.workspace import checkpoint

# Serialize the tree module with the UDFs, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(isolation_trees)


@dataclass(frozen=True)
class AnomalyModel:
    """A fitted isolation forest with its feature columns and anomaly score threshold."""

    features: Sequence[str]
    forest: Forest
    cutoff: float

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``is_anomaly``. Requires no shuffle and supports streaming DataFrames."""
        scored = df.withColumn("anomaly_score", _score(self.forest, self.features))
        return scored.selectExpr("*", _is_anomaly(f"{self.cutoff!r}D"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version at ``path``. Earlier versions are retained."""
        row = pa.table(
            {
                "features": [list(self.features)],
                "cutoff": [self.cutoff],
                **self.forest.to_row(),
            }
        )
        model_table(spark, path).replace(spark.createDataFrame(row))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AnomalyModel:
        row = model_table(spark, path).read().toArrow()
        if not row.num_rows:
            raise FileNotFoundError(f"No model has been saved at {path}.")
        return cls(
            row["features"][0].as_py(), Forest.from_row(row), row["cutoff"][0].as_py()
        )


def model_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of saved models. Each version contains one row."""
    return VersionedTable(
        spark, path, f"features array<string>, cutoff double, {Forest.SCHEMA}"
    )


@dataclass(frozen=True)
class IsolationForest:
    """Flags the share ``contamination`` of the rows that random splits on ``features`` isolate soonest.

    Null, NaN and infinite features count as 0. ``identity`` names columns that tell the rows apart. A table
    without such columns is first tallied by its features, with the tally as ``weight``.
    """

    features: Sequence[str]
    identity: Sequence[str]
    weight: str | None = None
    contamination: float = 0.05
    trees: int = 100
    sample_size: int = 256
    seed: int = 42

    def fit(self, df: DataFrame) -> tuple[AnomalyModel, DataFrame]:
        """Fit a single model and return it along with ``df`` plus ``anomaly_score`` and ``is_anomaly``."""
        row_count = df.selectExpr(f"sum({self.weight or 1})").first()[0]
        if not row_count:
            trivial_forest = Forest.grow(
                np.zeros((1, len(self.features))), 1, 1, self.seed
            )
            model = AnomalyModel(self.features, trivial_forest, cutoff=0.5)
            return model, model.flag(df)
        forest = Forest.from_row(
            self._grow(df.selectExpr("*", f"{row_count} AS _group_rows"), []).toArrow()
        )
        scored = checkpoint(
            ensure_parallelism(df).withColumn(
                "anomaly_score", _score(forest, self.features)
            )
        )
        cutoff = self._cutoffs(scored, []).first()["_cutoff"]
        return AnomalyModel(self.features, forest, cutoff), scored.selectExpr(
            "*", _is_anomaly(f"{cutoff!r}D")
        )

    def flag_within(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add ``anomaly_score`` and ``is_anomaly``, using a separate forest and cutoff for each group.

        There may be too many forests to broadcast, so each group is split into shards of at most
        about ``TASK_ROWS`` rows, and each shard is cogrouped with a copy of its forest.
        """
        columns = df.columns
        exprs = _feature_expressions(self.features)
        shard_rows = TASK_ROWS.of(df.sparkSession)
        size_aggs = named(
            _group_rows=f"sum({self.weight or 1})",
            _shards=f"ceil(count(*) / {shard_rows})",
        )
        with_sizes = Lookup(df.groupBy(*by).agg(*size_aggs), by).join(df)
        rows = with_sizes.select(
            *map(quoted, columns),
            *named(**exprs, _shard=f"pmod({self._row_hash}, _shards)"),
        )
        forests = self._grow(with_sizes, [*by, "_shards"]).selectExpr(
            "*", "explode(sequence(0, _shards - 1)) AS _shard"
        )

        def score_shard(shard: pa.Table, forest: pa.Table) -> pa.Table:
            scores = Forest.from_row(forest).score(
                np.column_stack([shard[name].to_numpy() for name in exprs])
            )
            return shard.select(columns).append_column("anomaly_score", [scores])

        shards = _repartition_and_group(rows, [*by, "_shard"]).cogroup(
            _repartition_and_group(forests, [*by, "_shard"])
        )
        scored = checkpoint(
            shards.applyInArrow(
                score_shard, f"{df.schema.toDDL()}, anomaly_score double"
            )
        )
        with_cutoffs = Lookup(self._cutoffs(scored, by), by).join(scored)
        return with_cutoffs.selectExpr("* EXCEPT (_cutoff)", _is_anomaly("_cutoff"))

    @property
    def _row_hash(self) -> str:
        return f"xxhash64({self.seed}, {', '.join(map(quoted, self.identity))})"

    def _grow(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Train one forest per group on a sample of about ``trees * sample_size`` of its ``_group_rows`` rows."""
        trees = self.trees
        sample_size = self.sample_size
        seed = self.seed
        exprs = _feature_expressions(self.features)
        expected = (
            f"({self.weight or 1} * least(1D, {trees * sample_size} / _group_rows))"
        )
        draws = f"floor({expected}) + int(shiftrightunsigned({self._row_hash}, 11) / pow(2, 53) < {expected} % 1)"
        pool = df.select(*by, *named(**exprs, _draws=draws)).filter("_draws > 0")

        def train(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by([(name, "ascending") for name in exprs])
            points = np.column_stack(
                [sample[name].to_numpy() for name in exprs]
            ).repeat(sample["_draws"], axis=0)
            return pa.table(
                {key: sample[key][:1] for key in by}
                | Forest.grow(points, trees, sample_size, seed).to_row()
            )

        if not by:
            return pool.groupBy().applyInArrow(train, Forest.SCHEMA)
        return _repartition_and_group(pool, by).applyInArrow(
            train, f"{pool.select(*by).schema.toDDL()}, {Forest.SCHEMA}"
        )

    def _cutoffs(self, scored: DataFrame, by: Sequence[str]) -> DataFrame:
        scores = unpivot_numeric(
            scored, ["anomaly_score"], [*by, self.weight] if self.weight else by
        )
        cutoffs = exact_quantiles(
            scores,
            [*by, "column_name"],
            {"_cutoff": 1 - self.contamination},
            self.weight,
        )
        return cutoffs.select(*by, "_cutoff")


def _feature_expressions(features: Sequence[str]) -> dict[str, str]:
    return {
        f"_feature{i}": f"coalesce({finite_or_null(quoted(name))}, 0)"
        for i, name in enumerate(features)
    }


def _repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group across all shuffle partitions, so Spark does not coalesce groups that are small but expensive."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _score(forest: Forest, features: Sequence[str]) -> Column:
    """Build the score column. The UDF captures the forest, whose size depends on its settings (600 KB by default)."""

    @F.arrow_udf("double")
    def anomaly_score(*feature_arrays: pa.Array) -> pa.Array:
        return pa.array(
            forest.score(
                np.column_stack([feature.to_numpy() for feature in feature_arrays])
            )
        )

    return anomaly_score(*map(F.expr, _feature_expressions(features).values()))


def _is_anomaly(cutoff: str) -> str:
    return f"anomaly_score > {cutoff} AS is_anomaly"
