"""Parse uploaded CSV files, stored one per row with their text in ``content``.

Each file has its own header, so columns are resolved by name for each file. Parsing runs in the JVM and
requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaymill.functions.columns import sql_literals
from assaymill.functions.csv_text import split_records, split_fields
from assaymill.functions.inference import cell_type_flag, inferred_type
from assaymill.functions.numbers import is_number, canonical_number
from assaymill.functions.text import header_name, unless_missing


def _with_pushdown_barrier(df: DataFrame, **expressions: str) -> DataFrame:
    """Add each column in order through a generator, so Spark cannot inline expensive expressions into later filters."""
    for name, expression in expressions.items():
        df = df.withColumn(name, F.expr(f"explode(array({expression}))"))
    return df


def parse_files(files: DataFrame) -> DataFrame:
    """Add ``readable`` and, for a readable file, its ``header``, ``names`` and ``records``.

    A file is unreadable if it is null, has no header, has an unclosed quote, or has a record with more fields
    than its header. ``names`` are the header's column names. A record is an array of cells, with null markers
    converted to null, and may be shorter than the header.
    """
    lines_expr = (
        f"transform({split_records('content')}, line -> {split_fields('line')})"
    )
    is_readable = "coalesce(size(_lines) > 0 AND forall(_lines, fields -> size(fields) <= size(_lines[0])), false)"
    cells_expr = f"transform(fields, cell -> {unless_missing('cell')})"
    return _with_pushdown_barrier(files, _lines=lines_expr).selectExpr(
        "* EXCEPT (_lines)",
        f"{is_readable} AS readable",
        "CASE WHEN readable THEN _lines[0] END AS header",
        f"transform(header, field -> {header_name('field')}) AS names",
        f"CASE WHEN readable THEN transform(slice(_lines, 2, size(_lines)), fields -> {cells_expr}) END AS records",
    )


def explode_records(
    parsed: DataFrame,
    keep_cols: Sequence[str],
    columns: Sequence[str],
    records_col: str = "records",
    with_cells: bool = False,
) -> DataFrame:
    """Return one row per record, with the file's ``keep_cols``, a 1-based ``record_no`` and ``columns`` as strings.

    Duplicate column names resolve to the first occurrence, and missing columns are null. ``with_cells`` adds the
    full record as ``cells``.
    """
    positions = ", ".join(
        f"int(array_position(names, {sql_literals(name)})) - 1" for name in columns
    )
    with_positions = parsed.selectExpr(
        *keep_cols, records_col, f"array({positions}) AS _positions"
    )
    # With a non-outer generator, Spark would evaluate the records a second time to filter out files that have none.
    exploded = with_positions.selectExpr(
        *keep_cols, "_positions", f"posexplode_outer({records_col}) AS (_index, _cells)"
    )
    column_exprs = [
        f"get(_cells, _positions[{i}]) AS {name}" for i, name in enumerate(columns)
    ]
    extra_exprs = ["_cells AS cells"] if with_cells else []
    return exploded.filter("_index IS NOT NULL").selectExpr(
        *keep_cols, "_index + 1 AS record_no", *column_exprs, *extra_exprs
    )


def with_distinct_records(parsed: DataFrame) -> DataFrame:
    """Deduplicate each file's records into ``distinct_records``, keeping first occurrences in no particular order.

    A column whose values are all numeric within a file is compared by value, so 0.5 equals 0.50. Other
    columns are compared as exact strings.
    """
    # Length-prefix strings so a comma inside a cell cannot be mistaken for the key delimiter.
    cell_key = f"if(numeric, {canonical_number('cell')}, concat(string(octet_length(cell)), ':', cell))"
    dedup_key = (
        f"array_join(zip_with(cells, _numeric, (cell, numeric) -> {cell_key}), ',', '')"
    )
    first_occurrences = (
        "filter(_sorted, (record, at) -> at = 0 OR record.key != _sorted[at - 1].key)"
    )
    return _with_pushdown_barrier(
        parsed,
        _numeric=f"transform(header, (_, at) -> forall(records, cells -> {is_number('get(cells, at)')} IS NOT FALSE))",
        # Sort to make duplicates adjacent; array_distinct would compare every pair of records.
        _sorted=f"sort_array(transform(records, (cells, at) -> struct({dedup_key} AS key, at AS at)))",
        distinct_records=f"transform({first_occurrences}, record -> records[record.at])",
    ).drop("_numeric", "_sorted")


def with_complete_records(
    parsed: DataFrame, records_col: str, required_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the records in ``records_col`` that have no nulls in ``required_cols``."""
    not_null_checks = "zip_with(cells, _required, (cell, required) -> cell IS NOT NULL OR NOT required)"
    flagged = _with_pushdown_barrier(
        parsed,
        _required=f"transform(names, name -> name IN ({sql_literals(*required_cols)}))",
    )
    complete_records = (
        f"filter({records_col}, cells -> NOT array_contains({not_null_checks}, false))"
    )
    return flagged.selectExpr(
        "* EXCEPT (_required)", f"{complete_records} AS {output_col}"
    )


def infer_column_types(parsed: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per header field: ``keep_cols``, 1-based position, raw_header, inferred_type and null_count."""
    type_flags = f"aggregate(records, 0, (seen, cells) -> seen | {cell_type_flag('get(cells, at)')})"
    null_count = "size(filter(records, cells -> get(cells, at) IS NULL))"
    profiles = f"transform(header, (field, at) -> struct(at + 1, field, {type_flags}, bigint({null_count})))"
    fields = parsed.selectExpr(
        *keep_cols, f"inline({profiles}) AS (position, raw_header, kinds, null_count)"
    )
    type_expr = f"{inferred_type('kinds')} AS inferred_type"
    return fields.selectExpr(
        *keep_cols, "position", "raw_header", type_expr, "null_count"
    )


def header_problems(expected_cols: Sequence[str]) -> str:
    """Return SQL listing a parsed file's missing, repeated or extra columns as (column_name, problem) pairs."""
    expected_array = f"array({sql_literals(*expected_cols)})"
    columns_by_problem = {
        "missing": f"array_except({expected_array}, names)",
        "repeated": f"filter({expected_array}, name -> size(names) - size(array_remove(names, name)) > 1)",
        "extra": f"array_except(names, {expected_array})",
    }
    problem_exprs = (
        f"transform({names}, offender -> struct(offender AS column_name, '{problem}' AS problem))"
        for problem, names in columns_by_problem.items()
    )
    return f"concat({', '.join(problem_exprs)})"
