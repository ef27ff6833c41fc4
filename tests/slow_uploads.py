"""Slow, pure-Python reference for upload parsing and validation. Shares no code with the Spark expressions."""

import re
import unicodedata
from collections import Counter

from assaymill.functions.text import NULL_MARKERS
from assaymill.study import COHORT_KEY, IDS, REGISTRATIONS, RESULTS, THRESHOLD
from tests.comparing import read_stored_rows

WHITESPACE_CHARS = "\t\n\v\f\r\x85" + "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c).startswith("Z")
)
EXPECTED_COLUMNS = {"subjects": REGISTRATIONS.columns, "results": RESULTS.columns}


def number(cell):
    text = (cell or "").strip(WHITESPACE_CHARS)
    if text.lower().lstrip("+-") not in ("inf", "infinity") and set(text) - set(
        "0123456789+-.eE"
    ):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def whole_id(cell):
    digits, _, fraction = (cell or "").strip(WHITESPACE_CHARS).partition(".")
    is_integer = re.fullmatch("[+-]?[0-9]+", digits) and not fraction.strip("0")
    return int(digits) if is_integer and -(2**63) <= int(digits) < 2**63 else None


def column_name(field):
    text = re.sub(r"\(.*?\)", "", field.lower())
    return "_".join(
        "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in text).split()
    )


def split_csv(content):
    """Return the non-empty lines as lists of fields, or None if a quoted field is unterminated."""
    lines, quotes_closed = parse_complete_lines(content)
    return lines if quotes_closed else None


def validate_csv(content):
    """Return the first error and its record index, or the record, non-null cell and character counts if valid."""
    lines, quotes_closed = parse_complete_lines(content or "")
    errors = [
        ("long_record", index)
        for index, line in enumerate(lines)
        if len(line) > len(lines[0])
    ]
    errors += [("open_quote", len(lines))] * (not quotes_closed) + [
        ("no_header", None)
    ] * (not lines)
    cells = [cell for line in lines[1:] for cell in line if cell not in NULL_MARKERS]
    return (
        (*errors[0], None, None, None)
        if errors
        else (None, None, len(lines) - 1, len(cells), len("".join(cells)))
    )


def parse_complete_lines(content):
    text, pos = content.removeprefix("﻿"), 0
    lines = []
    while pos < len(text):
        fields, field_start, line_start = [""], pos, pos
        while pos < len(text) and not text.startswith(("\n", "\r\n"), pos):
            if text[pos] == '"' and pos == field_start:
                pos += 1
                while not text.startswith('"', pos) or text.startswith('""', pos):
                    if pos >= len(text):
                        return lines, False
                    fields[-1] += text[pos]
                    pos += 2 if text[pos] == '"' else 1
            elif text[pos] == ",":
                fields.append("")
                field_start = pos + 1
            else:
                fields[-1] += text[pos]
            pos += 1
        if pos > line_start:
            lines.append(fields)
        pos += 2 if text.startswith("\r\n", pos) else 1
    return lines, True


class Upload:
    def __init__(self, row):
        self.file_id = row["file_id"]
        self.delivery_id = row["delivery_id"]
        self.kind = row["file_kind"]
        self.received_at = row["received_at"]
        lines = split_csv(row["content"] or "")
        self.readable = bool(lines) and max(map(len, lines)) == len(lines[0])
        self.header, *records = lines if self.readable else [[]]
        self.names = [column_name(field) for field in self.header]
        padded = [
            record + [""] * (len(self.header) - len(record)) for record in records
        ]
        self.records = [
            [None if cell in NULL_MARKERS else cell for cell in record]
            for record in padded
        ]

    def column(self, index):
        return [record[index] for record in self.records]

    def by_name(self, record):
        return {name: record[self.names.index(name)] for name in self.names}

    def is_numeric(self, index):
        return all(
            cell is None or number(cell) is not None for cell in self.column(index)
        )

    def inferred_type(self, index):
        cells = self.column(index)
        if not cells:
            return "string"
        if all(whole_id(cell) is not None and "." not in cell for cell in cells):
            return "bigint"
        if self.is_numeric(index):
            return "double"
        return (
            "boolean"
            if all(cell and cell.lower() in ("true", "false") for cell in cells)
            else "string"
        )

    def distinct_records(self):
        numeric_mask = [self.is_numeric(index) for index in range(len(self.header))]
        first_record_by_key = {}
        for record in self.records:
            key = tuple(
                whole_id(cell) or number(cell) if is_numeric else cell
                for cell, is_numeric in zip(record, numeric_mask)
            )
            first_record_by_key.setdefault(key, record)
        return list(first_record_by_key.values())

    def kept_records(self):
        key_indices = [
            index for index, name in enumerate(self.names) if name in IDS + COHORT_KEY
        ]
        return [
            record
            for record in self.distinct_records()
            if all(record[index] is not None for index in key_indices)
        ]

    def header_problems(self):
        if not self.readable or self.kind not in EXPECTED_COLUMNS:
            return []
        expected = EXPECTED_COLUMNS[self.kind]
        return (
            [(name, "missing") for name in expected if name not in self.names]
            + [(name, "repeated") for name in expected if self.names.count(name) > 1]
            + [(name, "extra") for name in set(self.names) - set(expected)]
        )


def read_uploads(tables):
    return [Upload(row) for row in read_stored_rows(tables, "delivery_files")]


def validate_delivery(uploads, catalog):
    """Return the validation status of a delivery's files and the number of rows it publishes."""
    uploads = sorted(
        (upload for upload in uploads if upload.kind in EXPECTED_COLUMNS),
        key=lambda upload: upload.kind,
    )
    if [upload.kind for upload in uploads] != ["results", "subjects"]:
        return "wrong_files", 0
    if not all(upload.readable for upload in uploads):
        return "unreadable", 0
    if any(upload.header_problems() for upload in uploads):
        return "bad_columns", 0
    results, subjects = (
        [upload.by_name(record) for record in upload.kept_records()]
        for upload in uploads
    )
    if any(
        whole_id(row[name]) is None
        for row in results + subjects
        for name in IDS
        if name in row
    ):
        return "bad_id", 0
    entries = {
        tuple(
            (name, None if cell in NULL_MARKERS else cell) for name, cell in row.items()
        )
        for row in catalog
    }
    cohorts = [
        dict(entry) for entry in entries if None not in _get_cohort_key(dict(entry))
    ]
    key_counts = [
        Counter(map(_parse_sample_id, results)),
        Counter(map(_parse_sample_id, subjects)),
        Counter(map(_get_cohort_key, cohorts)),
    ]
    if any(count > 1 for counts in key_counts for count in counts.values()):
        return "repeated_key", 0
    joined_rows = [
        result | subject | cohort
        for result in results
        for subject in subjects
        if _parse_sample_id(result) == _parse_sample_id(subject)
        for cohort in cohorts
        if _get_cohort_key(cohort) == _get_cohort_key(subject)
        and cohort["project_name"] is not None
    ]
    return (
        ("broken_rule", 0)
        if any(map(_has_rule_violation, joined_rows))
        else ("accepted", len(joined_rows))
    )


def _parse_sample_id(row):
    return whole_id(row["sample_id"])


def _get_cohort_key(row):
    return tuple(row[column] for column in COHORT_KEY)


def _has_rule_violation(row):
    return (
        any(whole_id(row[name]) < 1 for name in IDS)
        or row["cancer_detected"] not in ("Yes", "No", None)
        or any(
            not 0 <= (number(row[name]) or 0) <= 1
            for name in ("detection_value", "sample_quality")
        )
        or number(row[THRESHOLD]) is None
        or any(
            row[name] is None
            for name in ("type", "study_name", "study_cohort_name", "disease_name")
        )
    )
