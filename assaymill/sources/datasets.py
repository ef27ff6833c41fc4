"""Read and write CSV and Parquet datasets of any schema. A dataset is one file or a folder of part files."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from assaymill.functions.columns import quoted
from assaymill.functions.csv_text import split_fields
from assaymill.functions.inference import (
    cell_type_flag,
    inferred_type,
    cast_to_inferred_type,
)
from assaymill.operators.cleaning import nullify_markers, nullify_nans, with_expressions
from assaymill.sources.csv_files import read_header_and_records
from assaymill.sources.filesystem import SUCCESS_MARKER_OPTIONS
from assaymill.sources.workspace import observe_metrics

log = logging.getLogger(__name__)

# Escape quotes by doubling them instead of with a backslash, and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def load_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as CSV or Parquet based on its extension, normalizing missing values to null."""
    return nullify_nans(open_dataset(spark, path))


def open_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Like ``load_dataset``, but preserve NaN so filters on doubles can be pushed down to a Parquet scan."""
    return (
        infer_types(read_csv_text(spark, path))
        if _file_format(path) == "csv"
        else spark.read.parquet(path)
    )


def dataset_writer(path: str) -> Callable[[DataFrame, str], int]:
    """Return the writer function for the extension of ``path``."""
    return write_csv if _file_format(path) == "csv" else write_parquet


def _file_format(path: str) -> str:
    name = path.rstrip("/").rpartition("/")[2]
    extension = name.rpartition(".")[2].lower() if "." in name else ""
    if extension not in ("csv", "parquet"):
        raise ValueError(
            f"The extension {extension!r} of {path} is neither csv nor parquet."
        )
    return extension


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_csv``, using one task per part file."""
    return spark.read.options(multiLine=True, **_CSV_DIALECT).csv(path, schema)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV as string columns named by the header, converting null markers to null.

    Short records are padded with nulls. A missing header, an unclosed quote, extra fields or a header mismatch
    between part files raises ``MalformedCsvError`` with the file name before any rows are returned.
    """
    header, records = read_header_and_records(spark, path)
    names = _column_names(header)
    # Use a generator so fields are split only once, however many columns and filters reference them.
    fields_df = records.selectExpr(f"explode(array({split_fields('text')})) AS fields")
    column_exprs = (
        f"get(fields, {position}) AS {quoted(name)}"
        for position, name in enumerate(names)
    )
    return nullify_markers(fields_df.selectExpr(*column_exprs))


def _column_names(header: Sequence[str]) -> list[str]:
    """Return unique column names, suffixing empty or duplicate (case-insensitive) names with their position."""
    name_counts = Counter(field.lower() for field in header)
    names = []
    for position, name in enumerate(header):
        if not name or name_counts[name.lower()] > 1:
            name = f"{name or '_c'}{position}"
            while name.lower() in name_counts:
                name += "_"
            name_counts[name.lower()] = 1
        names.append(name)
    return names


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the type inferred from all of its values. Requires one aggregation pass."""
    types = df.selectExpr(
        *(
            inferred_type(f"bit_or({cell_type_flag(quoted(name))})")
            for name in df.columns
        )
    ).first()
    return with_expressions(
        df,
        {
            name: cast_to_inferred_type(quoted(name), dtype)
            for name, dtype in zip(df.columns, types)
        },
    )


def write_csv(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` as CSV with a header, writing nulls as empty fields. Log and return the row count."""
    return _overwrite(df, path, "csv", **_CSV_DIALECT)


def write_parquet(df: DataFrame, path: str) -> int:
    """Overwrite ``path`` as Parquet. Log and return the row count."""
    return _overwrite(df, path, "parquet")


def _overwrite(df: DataFrame, path: str, file_format: str, **options: object) -> int:
    df, observation = observe_metrics(df)
    df.write.mode("overwrite").format(file_format).options(
        **SUCCESS_MARKER_OPTIONS, **options
    ).save(path)
    row_count = observation.get["rows"]
    log.info("Wrote %d rows to %s", row_count, path)
    return row_count
