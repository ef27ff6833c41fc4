"""Read CSV files of any size with the parsing rules of ``functions.csv_text``.

Spark's CSV reader assigns a whole file to one task in multiline mode, infers the line separator from the first
bytes, and lets an unclosed quote consume the rest of a file. This module scans files as lines, in splits of any
size. A split's initial quote state is unknown, so record numbers are computed for both states, and one summary
row per split then resolves which applies. Only multiline records are shuffled, and only once.
Consecutive lines with the same state are grouped into one row (a run), so these steps need not process each line.
If every line is verified to be a complete record, the dataset is read directly, without record numbering.
In a folder with many small files, each small file is read whole and split into records within a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.functions.columns import named
from assaymill.functions.csv_text import (
    all_quotes_closed,
    split_complete_records,
    count_fields,
    all_file_quotes_closed,
    split_fields,
)
from assaymill.operators.joins import Lookup, shuffle_join, union_all
from assaymill.sources.small_files import (
    detect_small_files_folder,
    read_small_files,
    to_reader_glob,
)
from assaymill.sources.workspace import checkpoint, checkpoint_with_metrics

NO_HEADER = "no_header"
OPEN_QUOTE = "open_quote"
LONG_RECORD = "long_record"

_RECORD_COLUMNS = ("file", "bigint(number) AS number", "text")
_QUOTE_STATE_TYPE = (
    "struct<starts_inside: boolean, ends_inside: boolean, records: bigint>"
)
_LINE_RUN_SCHEMA = f"""file bigint, split bigint, size bigint, is_filled boolean, outside {_QUOTE_STATE_TYPE}, inside {_QUOTE_STATE_TYPE},
    last_line bigint, bytes bigint, texts array<string>"""
_MAX_LINES_PER_RUN = 1000
# Skip the line-per-record fast path if any of this many leading lines has an unclosed quote. Never affects results.
_OPENING_LINES = 10_000
_IS_MULTILINE = "(state.starts_inside OR state.ends_inside)"
# Without a trailing line feed, line lengths (each including one) sum to the file size plus 1, minus 3 for a BOM.
_UNTERMINATED_SURPLUS = "(1, -2)"


class MalformedCsvError(ValueError):
    """Raised when a CSV dataset cannot be read without losing values or misaligning columns."""


def read_header_and_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Return the common header and each data record's ``text`` for ``path``, or raise ``MalformedCsvError``."""
    if not detect_small_files_folder(spark, path) and (
        result := _try_read_lines_as_records(_scan(spark, path))
    ):
        return result
    files = CsvFiles(spark, path)
    return files.header(), files.records().filter("number > 0").select("text")


class CsvFiles:
    """Reader for the CSV file or folder at ``path``. Files are scanned once, on construction."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._groups: list[_WholeFiles | _SplitFiles] = []
        unread_paths = [path]
        if folder := detect_small_files_folder(spark, path):
            small_files = _WholeFiles(read_small_files(spark, folder))
            self._groups.append(small_files)
            unread_paths = small_files.unread()
        if unread_paths:
            self._groups.append(_SplitFiles(_scan(spark, unread_paths)))

    def records(self) -> DataFrame:
        """Return each complete record's ``file`` (path hash), ``number`` (0 for the header) and ``text``."""
        return union_all(group.records for group in self._groups)

    def header(self) -> list[str]:
        """Return the common header, or raise ``MalformedCsvError`` naming a malformed or mismatched file."""
        if not any(group.left_open for group in self._groups):
            by_header = self.records().groupBy(
                *named(text="if(number = 0, text, NULL)")
            )
            stats = by_header.agg(
                *named(
                    files="count_if(number = 0)", fields=f"max({count_fields('text')})"
                )
            )
            agg_exprs = (
                f"min({split_fields('text')})",
                f"max({split_fields('text')})",
                "sum(files)",
                "max(fields)",
            )
            header, max_header, file_count, max_fields = stats.selectExpr(
                *agg_exprs
            ).first()
            if (
                file_count == sum(group.files for group in self._groups) > 0
                and header == max_header
                and max_fields == len(header)
            ):
                return header
        error_expr = (
            "min(struct(path, fault, fault_record)) FILTER (WHERE fault IS NOT NULL)"
        )
        error, min_file, max_file = (
            self.report()
            .selectExpr(error_expr, "min((header, path))", "max((header, path))")
            .first()
        )
        if error:
            location = (
                "" if error.fault_record is None else f" in record {error.fault_record}"
            )
            raise MalformedCsvError(
                f"{error.path} is malformed: {error.fault}{location}"
            )
        raise MalformedCsvError(
            f"{max_file.path} has another header than {min_file.path}"
            if min_file
            else f"{self._path} is empty"
        )

    def report(self, **metrics: str) -> DataFrame:
        """Return each file's ``path``, ``header``, first error (``fault``, ``fault_record``) and ``metrics``.

        ``metrics`` are SQL aggregates over the file's ``records``, and are null for malformed files.
        """
        agg_exprs = named(
            long_record=f"min(number) FILTER (WHERE {count_fields('text')} > width)",
            **metrics,
        )
        error_expr = f"""CASE WHEN long_record IS NOT NULL THEN '{LONG_RECORD}'
            WHEN open_record IS NOT NULL THEN '{OPEN_QUOTE}' WHEN header IS NULL THEN '{NO_HEADER}' END"""
        return union_all(
            group.measured(agg_exprs) for group in self._groups
        ).selectExpr(
            "path",
            "header",
            f"{error_expr} AS fault",
            "coalesce(long_record, open_record) AS fault_record",
            *(f"if(fault IS NULL, {name}, NULL) AS {name}" for name in metrics),
        )


class _WholeFiles:
    """Small files read as one row per file. Records are numbered without a shuffle."""

    def __init__(self, contents: DataFrame) -> None:
        parsed = contents.selectExpr(
            "path",
            "xxhash64(path) AS file",
            f"{split_complete_records('content')} AS texts",
            f"NOT {all_file_quotes_closed('content')} AS is_open",
        )
        self._listed, metrics = checkpoint_with_metrics(
            parsed, files="count(texts)", left_open="count_if(is_open)"
        )
        self._read = self._listed.filter("texts IS NOT NULL")
        self._has_unread = metrics["files"] < metrics["rows"]
        self.files = metrics["files"]
        self.left_open = metrics["left_open"]
        self.records = self._read.selectExpr(
            "file", "posexplode(texts) AS (number, text)"
        ).selectExpr(*_RECORD_COLUMNS)

    def unread(self) -> list[str]:
        """Return globs for the listed files that must fall back to Spark's reader."""
        unread_files = (
            self._listed.filter("texts IS NULL").select("path").collect()
            if self._has_unread
            else []
        )
        return [to_reader_glob(row.path) for row in unread_files]

    def measured(self, agg_exprs: list[Column]) -> DataFrame:
        """Return each file's ``path``, ``header``, ``open_record`` and aggregates over its records and header ``width``."""
        with_header = self._read.selectExpr(
            "*", f"{split_fields('get(texts, 0)')} AS header"
        )
        with_width = with_header.selectExpr("file", "texts", "size(header) AS width")
        records = with_width.selectExpr(
            "file", "width", "posexplode(texts) AS (number, text)"
        ).selectExpr("width", *_RECORD_COLUMNS)
        files = with_header.selectExpr(
            "file",
            "path",
            "header",
            "if(is_open, bigint(size(texts)), NULL) AS open_record",
        )
        return shuffle_join(
            files, records.groupBy("file").agg(*agg_exprs), ["file"], "left"
        )


class _SplitFiles:
    """Files of any size, scanned as lines. Exposes records and metrics like ``_WholeFiles``."""

    def __init__(self, scan: DataFrame) -> None:
        self._paths = scan.inputFiles()
        # Checkpoint because a rescan could produce different split boundaries.
        runs = checkpoint(_group_line_runs(scan))
        metrics = {
            "left_open": "count(open_record)",
            "with_breaks": "count_if(has_quoted_break)",
        }
        self._splits = Lookup(_resolve_split_states(runs), ["file", "split"], **metrics)
        self.files, self.left_open = len(self._paths), self._splits.metrics["left_open"]
        numbered_lines = _assign_record_numbers(self._splits.join(runs))
        self.records = _get_single_line_records(numbered_lines)
        if self._splits.metrics["with_breaks"]:
            self.records = self.records.unionByName(
                checkpoint(_merge_multiline_records(numbered_lines))
            )

    def measured(self, agg_exprs: list[Column]) -> DataFrame:
        headers = self.records.filter("number = 0").selectExpr(
            "file", f"{split_fields('text')} AS header"
        )
        headers = Lookup(headers, ["file"])
        file_metrics = (
            headers.join(self.records)
            .withColumn("width", F.size("header"))
            .groupBy("file")
            .agg(*agg_exprs)
        )
        scanned = self._splits.table.filter("split = 0").select("file", "open_record")
        # The scan skips empty files, but Spark's file listing includes them.
        paths = pa.table({"path": pa.array(self._paths, pa.string())})
        listing = scanned.sparkSession.createDataFrame(paths).selectExpr(
            f"{_strip_empty_authority('path')} AS path"
        )
        path_hashes = f"array_distinct(array(xxhash64(path), xxhash64({_add_empty_authority('path')})))"
        matched = listing.selectExpr("path", f"explode({path_hashes}) AS file").join(
            scanned, "file"
        )
        return listing.join(
            matched.join(headers.table, "file", "left").join(
                file_metrics, "file", "left"
            ),
            "path",
            "left",
        )


def _scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read each line as ``value``, with its file and split. The line reader strips a leading byte order mark."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_size AS size",
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        "value",
    )


def _line_text_expr(keeps_return: str = "false") -> str:
    return rf"if(endswith(value, '\r') AND NOT ({keeps_return}), left(value, length(value) - 1), value) AS text"


def _try_read_lines_as_records(scan: DataFrame) -> tuple[list[str], DataFrame] | None:
    """Fast path for ``read_header_and_records``. Return None if a file is malformed or line position matters.

    All lines are validated. Position matters if a line has an unclosed quote, repeats the header, or ends its
    file with a carriage return.
    """
    lines = scan.selectExpr("*", _line_text_expr())
    has_unclosed_quote = f"bool_or(NOT {all_quotes_closed('value')})"
    sample_aggs = named(
        text="first(text) FILTER (WHERE split = 0 AND text != '')",
        opens_quote=has_unclosed_quote,
    )
    sample_stats = lines.coalesce(1).limit(_OPENING_LINES).agg(*sample_aggs)
    sample = sample_stats.selectExpr("*", f"{split_fields('text')} AS fields").first()
    if sample.text is None or sample.opens_quote:
        return None
    lines = lines.withColumn("is_header", F.col("text") == sample.text)
    split_aggs = named(
        first_filled="min(line) FILTER (WHERE text != '')",
        last_header="max(line) FILTER (WHERE is_header)",
        ends_in_return=r"max(line) <=> max(line) FILTER (WHERE endswith(value, '\r'))",
        bytes="sum(octet_length(value) + 1)",
        fields=f"max({count_fields('text')})",
        opens_quote=has_unclosed_quote,
    )
    is_line_delimited = f"""max(fields) = {len(sample.fields)} AND NOT bool_or(opens_quote)
        AND min(array(split, first_filled)) FILTER (WHERE first_filled IS NOT NULL)
            = max(array(split, last_header)) FILTER (WHERE last_header IS NOT NULL)
        AND NOT (max_by(ends_in_return, split) AND sum(bytes) - size IN {_UNTERMINATED_SURPLUS})"""
    splits = (
        lines.withColumn("line", F.monotonically_increasing_id())
        .groupBy("file", "size", "split")
        .agg(*split_aggs)
    )
    if splits.groupBy("file", "size").agg(*named(is_plain=is_line_delimited)).filter(
        "is_plain"
    ).count() < len(scan.inputFiles()):
        return None
    return sample.fields, lines.filter("text != '' AND NOT is_header").select("text")


def _assign_record_numbers(runs: DataFrame) -> DataFrame:
    """Explode runs already joined to their splits into lines, with resolved quote ``state`` and record ``number``."""
    resolved = runs.selectExpr(
        "*", "if(enters_inside, inside, outside) AS state", "size(texts) - 1 AS last"
    )
    lines = resolved.selectExpr(
        "* EXCEPT (texts)", "posexplode(texts) AS (place, value)"
    )
    return lines.selectExpr("*", "last_line - (last - place) AS line").selectExpr(
        "file",
        "struct(split, line) AS position",
        "state",
        "records_before + state.records - 1 - if(is_filled AND NOT state.starts_inside, last - place, 0) AS number",
        # A carriage return is part of the line terminator only before a line feed and outside quotes.
        _line_text_expr(keeps_return="state.ends_inside OR line <=> unterminated_line"),
        "value",
        "open_record",
    )


def _get_single_line_records(lines: DataFrame) -> DataFrame:
    # A lone carriage return at end of file was numbered as an empty line, so correct its record number.
    number_expr = r"number + int(text = '\r' AND value = '\r') AS number"
    return lines.filter(f"NOT {_IS_MULTILINE} AND text != ''").selectExpr(
        "file", number_expr, "text"
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    by_record = lines.filter(f"{_IS_MULTILINE} AND NOT number <=> open_record").groupBy(
        "file", "number"
    )
    return by_record.agg(
        *named(
            text=r"array_join(sort_array(collect_list(struct(position, text))).text, '\n')"
        )
    )


def _strip_empty_authority(path: str) -> str:
    """Remove a URI's empty authority. Spark reports the same file both with and without it."""
    return f"regexp_replace({path}, '^([^/]+:)///', '$1/')"


def _add_empty_authority(path: str) -> str:
    """Add an empty authority to a URI, reversing ``_strip_empty_authority``."""
    return f"regexp_replace({path}, '^([^/]+:)/(?!/)', '$1///')"


def _group_line_runs(scan: DataFrame) -> DataFrame:
    """Group consecutive lines into runs of ``texts`` that share a quote state and are all empty or all non-empty.

    Each run has the index of its ``last_line`` within the split, and that line's state assuming the split starts
    ``outside`` or ``inside`` quotes. Python only propagates flags in scan order and never parses the text.
    """

    def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_run = None
        for batch in batches:
            file, split, is_non_empty, opens_quote, stays_open, length = map(
                np.asarray, batch.columns[:6]
            )
            row_idx = np.arange(len(split))
            is_split_start = np.append(
                True, (file[1:] != file[:-1]) | (split[1:] != split[:-1])
            )
            start_idx = np.maximum.accumulate(row_idx * is_split_start)
            continues_split = (start_idx == 0) & bool(
                prev_run
                and (file[0], split[0]) == (prev_run["file"], prev_run["split"])
            )
            line_idx = (
                row_idx
                - start_idx
                + continues_split * (prev_run["last_line"] + 1 if prev_run else 0)
            )
            states, flags = {}, [is_non_empty]
            for case in ("outside", "inside"):
                enters_inside = np.where(
                    continues_split,
                    bool(prev_run and prev_run[case]["ends_inside"]),
                    case == "inside",
                )
                # Each line either resets the quote state to a fixed value, preserves it or toggles it.
                reset_idx = np.maximum.accumulate(
                    row_idx * (is_split_start | (opens_quote == stays_open))
                )
                toggles = np.cumsum(opens_quote & ~stays_open)
                ends_inside = np.where(enters_inside, stays_open, opens_quote)[
                    reset_idx
                ] ^ ((toggles - toggles[reset_idx]) % 2 == 1)
                starts_inside = np.where(
                    is_split_start, enters_inside, np.roll(ends_inside, 1)
                )
                prefix_counts = np.append(0, np.cumsum(is_non_empty & ~starts_inside))
                record_counts = (
                    prefix_counts[1:]
                    - prefix_counts[start_idx]
                    + continues_split * (prev_run[case]["records"] if prev_run else 0)
                )
                state = {
                    "starts_inside": starts_inside,
                    "ends_inside": ends_inside,
                    "records": record_counts,
                }
                states[case] = pa.record_batch(state).to_struct_array()
                flags += [starts_inside, ends_inside]
            state_changed = np.append(True, np.diff(flags).any(axis=0))
            offsets = np.append(
                row_idx[
                    is_split_start | state_changed | (row_idx % _MAX_LINES_PER_RUN == 0)
                ],
                len(row_idx),
            )
            run_ends = offsets[1:] - 1
            runs = {
                name: batch[name].take(run_ends)
                for name in ("file", "split", "size", "is_filled")
            }
            runs |= {case: state.take(run_ends) for case, state in states.items()}
            runs |= {
                "last_line": line_idx[run_ends],
                "bytes": np.add.reduceat(length, offsets[:-1]),
            }
            prev_run = pa.record_batch(runs)[-1:].to_pylist()[0]
            yield pa.record_batch(
                runs
                | {
                    "texts": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), batch["value"]
                    )
                }
            )

    quote_prefixed = """concat('"', value)"""
    lines = scan.selectExpr(
        "file",
        "split",
        r"value NOT IN ('', '\r') AS is_filled",
        f"NOT {all_quotes_closed('value')} AS opens",
        f"""NOT (contains(value, '"') AND {all_quotes_closed(quote_prefixed)}) AS stays_open""",
        "octet_length(value) + 1L AS length",
        "size",
        "value",
    )
    return lines.mapInArrow(build_runs, _LINE_RUN_SCHEMA)


def _resolve_split_states(runs: DataFrame) -> DataFrame:
    """Return each split's initial quote state (``enters_inside``), ``records_before`` offset and file-level state."""
    split_aggs = named(
        size="max(size)",
        bytes="sum(bytes)",
        final_line="max(last_line)",
        outside_breaks="bool_or(outside.ends_inside)",
        **{
            f"{case}_{name}": f"max_by({case}.{name}, last_line)"
            for case in ("outside", "inside")
            for name in ("ends_inside", "records")
        },
    )
    file_window = "OVER (PARTITION BY file)"
    running_window = "OVER (PARTITION BY file ORDER BY split)"
    derived_columns = {
        "flips": f"count_if(outside_ends_inside AND NOT inside_ends_inside) {running_window}",
        "settled": "if(outside_ends_inside = inside_ends_inside, int(inside_ends_inside) - flips, NULL)",
        "leaves_inside": f"pmod(coalesce(last(settled, true) {running_window}, 0) + flips, 2) = 1",
        "enters_inside": f"lag(leaves_inside, 1, false) {running_window}",
        "records": "if(enters_inside, inside_records, outside_records)",
        "has_quoted_break": "enters_inside OR outside_breaks",
        "records_before": f"sum(records) {running_window} - records",
        "open_record": f"if(max_by(leaves_inside, split) {file_window}, sum(records) {file_window} - 1, NULL)",
        "surplus": f"sum(bytes) {file_window} - size",
        "is_unterminated": f"split = max(split) {file_window} AND surplus IN {_UNTERMINATED_SURPLUS}",
    }
    splits = runs.groupBy("file", "split").agg(*split_aggs)
    for name, expression in derived_columns.items():
        splits = splits.selectExpr("*", f"{expression} AS {name}")
    file_columns = (
        "open_record",
        "if(is_unterminated, final_line, NULL) AS unterminated_line",
    )
    return splits.selectExpr(
        "file",
        "split",
        "enters_inside",
        "has_quoted_break",
        "records_before",
        *file_columns,
    )
