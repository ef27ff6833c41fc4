"""Intermediate results, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession

from assaymill.functions.columns import named
from assaymill.session import is_local_mode
from assaymill.sources.filesystem import get_fs_and_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a single machine may do without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    # The SparkContext only reads this setting at startup, but it may have been set on the session since.
    if current_dir is None or (
        configured_dir and urlparse(configured_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _get_local_checkpoint_dir(spark))
    return configured_dir or sc.getCheckpointDir()


def _get_local_checkpoint_dir(spark: SparkSession) -> str:
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="assaymill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory path and delete the directory on exit."""
    folder = new_temp_path(spark, label)
    try:
        yield folder
    finally:
        fs, path = get_fs_and_path(spark, folder)
        fs.delete(path, True)


def observe_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects a ``rows`` count and the SQL aggregates ``metrics`` on the next action."""
    observation = Observation()
    return df.observe(observation, *named(rows="count(*)", **metrics)), observation


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best for narrow tables that are read in full."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df``, collecting a ``rows`` count and ``metrics`` in the same pass."""
    df, observation = observe_metrics(df, **metrics)
    return checkpoint(df), observation.get


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Materialize ``df`` to a new Parquet directory. Best for loops and for wide tables that are only partly read.

    A checkpoint inherits Spark's size estimate, which is multiplied at every join. In a loop, the estimate can
    double in digits on each iteration until planning takes hours. Reading from files resets it to the actual size.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
