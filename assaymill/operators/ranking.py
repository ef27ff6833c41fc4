"""Top-k selection. Each task keeps only its local top rows, which avoids a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, per group or overall, with a 1-based ``position``."""
    candidates_df = df if by else df.orderBy(*order_by).limit(limit)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates_df.withColumn("position", position).filter(
        F.col("position") <= limit
    )
