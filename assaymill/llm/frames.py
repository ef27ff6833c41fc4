"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaymill.functions.columns import quoted
from assaymill.llm.arrays import chunk_slices
from assaymill.operators.joins import Lookup
from assaymill.session import shuffle_partitions

# Texts are processed in chunks of this many bytes, so that temporary arrays stay small and fit in cache.
CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size. Bounds the number of rows in a chunk.
ROW_BYTES = 64


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def sanitize_text(text: Column | str) -> Column:
    """Convert ``text`` to valid UTF-8, replacing nulls with empty strings."""
    text = column(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def packed(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns of ``df`` into a ``row`` struct to avoid name collisions, and add ``extra_cols``."""
    row = F.struct(*map(column, df.columns)).alias("row")
    return df.select(row, *(value.alias(name) for name, value in extra_cols.items()))


def unpack_with_results(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Unpack the struct created by ``packed`` and add ``results``, replacing columns of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns
            | {name.lower(): value.alias(name) for name, value in results.items()}
        ).values()
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to chunks of texts, never splitting a text. It must return one value per text."""

    @F.arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy() + ROW_BYTES
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_slices(sizes, CHUNK_BYTES)]
        )

    return apply_in_chunks(sanitize_text(text))


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete groups, sorted by the bigint ``key``. Group sizes must be bounded.

    Unlike ``applyInArrow``, a single call processes thousands of small groups.
    """

    def iter_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                pending_batches and pending_batches[0][key][0] != batch[key][0]
            ):
                yield pa.Table.from_batches(
                    [*pending_batches, batch[:last_group_start]]
                )
                pending_batches = []
            pending_batches.append(batch[last_group_start:])
        if pending_batches:
            yield pa.Table.from_batches(pending_batches)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in iter_complete_groups(batches):
            for result in func(table):
                yield from result.to_batches()

    return (
        df.repartition(shuffle_partitions(df.sparkSession), key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def bounded_sample(
    df: DataFrame, key: Sequence[str], max_rows: int, stratify_by: str | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` training rows by a hash of ``key``, so the result is independent of partitioning.

    With ``stratify_by``, each stratum gets an equal quota. Rows are prefiltered by a threshold on the hash, so the
    input to the final sort and limit does not grow with the table.
    """
    hash_fraction = F.pmod(
        F.xxhash64(F.lit("sample"), *map(column, key)), F.lit(1 << 53)
    ) / (1 << 53)
    hashed_df = packed(
        df, draw=hash_fraction, stratum=column(stratify_by) if stratify_by else F.lit(0)
    )
    strata = Lookup(
        hashed_df.groupBy("stratum").agg(F.count("*").alias("size")), ["stratum"]
    )
    rows_per_stratum = max_rows / max(strata.metrics["rows"], 1)
    filtered_df = (
        strata.join(hashed_df)
        .withColumn("place", F.col("draw") * F.col("size"))
        .filter(F.col("place") < rows_per_stratum)
    )
    return unpack_with_results(filtered_df.orderBy("place").limit(max_rows), {})
