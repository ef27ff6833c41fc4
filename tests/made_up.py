"""Small test tables with far more data quality issues than real ones. All names and values are synthetic."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from assaymill.sources.tables import SCHEMAS
from assaymill.study import COHORT_KEY, COHORT_NAMES, REGISTRATIONS, RESULTS, THRESHOLD

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

PROJECTS = ["P1", "P1", "P1", "p1", "007", "é/π=1 %41", "P1 "]
KEYS = [
    (project, study, cohort)
    for project in PROJECTS
    for study in ("S1", "S2")
    for cohort in ("A", "B")
]
NAMES = ["Alpha", "Alpha ", 'Beta, "North"', "Étude\\", "#1", "𝛄 ray", "Ｚ"]
REASONS = [
    None,
    "",
    "NA",
    " ",
    "Clot",
    " clot ",
    "CLOT\n",
    "cross-ContaminatioN",
    "contamİnation",
    "ÉCHEC",
    "échec",
    'said "no", twice',
    "one\r\ntwo\rthree",
    "dir\\",
    "\U0001f9ea",
    "～",
    "x" * 12_000 + "\ncontamination",
]
IN_RANGE = [
    "0",
    "1",
    "0.2",
    "0.50",
    ".5",
    "1.",
    "5e-1",
    "+0.25",
    "-0",
    " 0.3 ",
    "\t1E-3\n",
]
INVALID_NUMBERS = [
    None,
    "",
    "NA",
    "nan",
    "NAN",
    " NA ",
    " ",
    "0,42",
    "5%",
    "1d",
    "0x1p3",
    "1e",
    "٠.٥",
    "0.5\x1f",
]
OUT_OF_RANGE = ["1.01", "-1e-9", "inf", "-Infinity", "1e999", "35"]
STATUSES = (
    ["Finished"] * 4
    + ["Running"] * 3
    + ["Failed"] * 3
    + [None, "NULL", "finished", "Failed ", "Unknown"]
)
DATES = [
    "2024-02-03",
    "3/2/2024",
    "03/02/2024",
    "29/2/2024",
    "2023-12-31",
    "1/1/2021",
    "2022-07-15",
    None,
    "29/2/2023",
    "2024-2-3",
    "2024-02-03 ",
    "2024-02-03\n",
    "2024-13-01",
    "45321",
    "0000-01-01",
]
START = datetime(2025, 3, 1)


def tables(conflicts):
    rng = random.Random(7)
    cohorts = [_make_cohort(rng, key, conflicts) for key in dict.fromkeys(KEYS[:-3])]
    registrations = [
        _make_registration(rng, sample_id, conflicts) for sample_id in range(1, 260)
    ]
    results = [_make_result(rng, sample_id, conflicts) for sample_id in range(60, 280)]
    if conflicts:
        cohorts += [_make_cohort(rng, rng.choice(KEYS), True) for _ in range(4)] + [
            cohorts[1] | {"disease_name": "Other"}
        ]
        registrations += [
            _make_registration(rng, rng.randint(-1, 90), True) for _ in range(60)
        ]
        results += [
            _make_result(rng, rng.choice([-1, 0, *range(60, 90)]), True)
            for _ in range(60)
        ]
    return {
        "project_cohorts": _add_duplicates_and_missing_keys(rng, cohorts, COHORT_KEY),
        "subject_samples": _add_duplicates_and_missing_keys(
            rng, registrations, ["sample_id", "subject_id", *COHORT_KEY]
        ),
        "sample_run_results": _add_duplicates_and_missing_keys(
            rng, results, ["sample_id"]
        ),
        "sample_archive": [
            _make_archived_sample(rng, sample_id)
            for sample_id in rng.sample(range(200, 700), 500)
        ],
        "cohort_amendments": [
            _make_cohort(rng, rng.choice([*KEYS[10:], ("P1", "NA", "A")]), True)
            | {
                "amendment_id": amendment_id,
                "amended_at": rng.choice([None, START, START + timedelta(days=1)]),
            }
            for amendment_id in rng.sample(range(100), 25)
        ],
        "registration_feed": _make_feed(
            rng, _make_registration, 150, ["sample_id", "subject_id", "study_code"]
        ),
        "result_feed": _make_feed(rng, _make_result, 320, ["sample_id"]),
        "delivery_files": _make_delivery_files(rng),
    }


def write_tables(output_dir, rows_by_table):
    for name in SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(output_dir)


def write_rows(path, table_name, rows):
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def _weighted_choice(rng, common_values, rare_values, rare_probability=0.1):
    return (
        rng.choice(rare_values)
        if rare_values and rng.random() < rare_probability
        else rng.choice(common_values)
    )


def _make_cohort(rng, key, faulty):
    row = {
        name: _weighted_choice(rng, NAMES, [None, "n/a"] if faulty else [])
        for name in COHORT_NAMES
    }
    optional = {
        name: _weighted_choice(rng, NAMES, [None, "None"], 0.2)
        for name in ("project_name", "project_manager_name")
    }
    return row | optional | dict(zip(COHORT_KEY, key))


def _make_registration(rng, sample_id, faulty):
    return dict(zip(COHORT_KEY, rng.choice(KEYS))) | {
        "sample_id": sample_id,
        "subject_id": _weighted_choice(rng, range(1, 200), [0, -4] if faulty else [7]),
        "type": _weighted_choice(
            rng, ["plasma", "Plasma", "swab, buccal"], [None, "N/A"] if faulty else []
        ),
    }


def _make_result(rng, sample_id, faulty):
    return {
        "sample_id": sample_id,
        "cancer_detected": _weighted_choice(
            rng, ["Yes", "No", None, "<NA>"], ["yes", "No "] if faulty else []
        ),
        "detection_value": _weighted_choice(
            rng, IN_RANGE * 2 + INVALID_NUMBERS, OUT_OF_RANGE if faulty else []
        ),
        "sample_quality": _weighted_choice(
            rng, IN_RANGE * 2 + INVALID_NUMBERS, OUT_OF_RANGE if faulty else []
        ),
        THRESHOLD: _weighted_choice(
            rng, IN_RANGE + OUT_OF_RANGE, INVALID_NUMBERS if faulty else []
        ),
        "sample_status": rng.choice(STATUSES),
        "fail_reason": rng.choice(REASONS),
        "date_of_run": rng.choice(DATES),
    }


def _add_duplicates_and_missing_keys(rng, rows, key_columns):
    def replace_nulls_with_marker(row):
        return {name: "NULL" if value is None else value for name, value in row.items()}

    duplicates = [
        replace_nulls_with_marker(row) for row in rng.choices(rows, k=len(rows) // 8)
    ]
    null_key_rows = [
        row | {rng.choice(key_columns): None}
        for row in rng.choices(rows, k=len(rows) // 8)
    ]
    all_rows = rows + duplicates + null_key_rows + null_key_rows[:3]
    rng.shuffle(all_rows)
    return all_rows


def _make_archived_sample(rng, sample_id):
    invalid_values = [None, math.nan, math.inf, -math.inf]
    key = ("", "S1", "A") if sample_id == 699 else rng.choice(KEYS)
    detection = round(rng.random() ** 4, rng.choice([1, 6]))
    quality = round(1 - rng.random() ** 3, 3)
    return _make_cohort(rng, key, False) | {
        "sample_id": sample_id,
        "subject_id": _weighted_choice(rng, range(1, 120), [7], 0.33),
        "project_name": f"Project {key[0]}",
        "type": rng.choice(["plasma", "Plasma", "NA"]),
        "cancer_detected": _weighted_choice(
            rng, ["Yes" if rng.random() < detection + 0.1 else "No"], [None, "yes", ""]
        ),
        "detection_value": _weighted_choice(
            rng, [detection], [*invalid_values, 0.2, 1.0]
        ),
        "sample_quality": _weighted_choice(rng, [quality], invalid_values),
        THRESHOLD: _weighted_choice(rng, [0.3, 0.5], [math.nan, 35.0, quality]),
        "sample_status": (
            "Failed"
            if rng.random() > quality
            else rng.choice(STATUSES + ["Finished"] * 9)
        ),
        "fail_reason": rng.choice(REASONS),
        "date_of_run": rng.choice(DATES),
    }


def _make_feed(rng, make_row, num_reports, key_columns):
    """Generate feed messages with coarse timestamps, so ties and gaps of exactly a day or a week are common."""

    def random_timestamp():
        return START + timedelta(
            days=rng.randrange(16),
            hours=rng.choice([0, 2.5]),
            microseconds=rng.choice([0, 0, 1]),
        )

    reports = [
        make_row(rng, rng.randint(-1, 90), True)
        | {"reported_at": _weighted_choice(rng, [random_timestamp()], [None])}
        for _ in range(num_reports)
    ]
    reports += [row | {rng.choice(key_columns): None} for row in reports[:10]]
    messages = reports + rng.choices(reports, k=num_reports // 5)
    message_ids = rng.sample(range(10 * num_reports), len(messages))
    return [
        row | {"message_id": message_id, "received_at": random_timestamp()}
        for row, message_id in zip(messages, message_ids)
    ]


def _make_delivery_files(rng):
    uploads = []
    for delivery_id in range(150):
        kinds = _weighted_choice(
            rng,
            [["subjects", "results"]],
            [["results"], ["subjects", "results", "results"], ["notes"]],
        )
        uploads += [
            (delivery_id, kind, _make_csv_file(rng, kind))
            for kind in kinds + _weighted_choice(rng, [[]], [["Results"]])
        ]
    # Fuzz the CSV parser with random combinations of quotes, commas and line endings.
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        " ",
        "1",
        "1.0",
        "NA",
        "true",
        "﻿",
        "sample_id",
    ]
    uploads += [
        (
            1000 + i // 2,
            ("subjects", "results")[i % 2],
            "".join(rng.choices(tokens, k=rng.randrange(14))),
        )
        for i in range(500)
    ]
    return [
        {
            "file_id": file_id,
            "delivery_id": delivery_id,
            "file_kind": kind,
            "file_name": f"{file_id}.csv",
            "received_at": START + timedelta(hours=rng.randrange(300)),
            "content": content,
        }
        for file_id, (delivery_id, kind, content) in enumerate(uploads)
    ]


def _make_csv_file(rng, kind):
    layout, make_row = (
        (REGISTRATIONS, _make_registration)
        if kind == "subjects"
        else (RESULTS, _make_result)
    )
    rows = [
        make_row(rng, sample_id, rng.random() < 0.2)
        for sample_id in rng.sample(range(1, 7), rng.randrange(6))
    ]
    edge_case_ids = ["1.0", " 2 ", "3e0", "4.5", "x", "9" * 19, 2**53, 2**53 + 1, None]
    rows += [
        row
        | {
            "sample_id": _weighted_choice(
                rng, [f"{row['sample_id']}.0"], edge_case_ids, 0.25
            )
        }
        for row in rows[:1] * 2
    ]
    columns = rng.sample(layout.columns, len(layout.columns) - (rng.random() < 0.03))
    columns += _weighted_choice(
        rng, [[]], [["sample_id"], ["(note)"], ["Größe² (a\nb)"], ["ok", "ok"]], 0.06
    )
    format_header = rng.choice(
        [str, str.upper, lambda name: f" {name.replace('_', '–').title()} (a, b) (c)"]
    )
    lines = [
        [format_header(name) for name in columns],
        *([row.get(name, "TRUE") for name in columns] for row in rows),
    ]
    line_ending = rng.choice(["\n", "\r\n", "\n\r\n"])
    text = line_ending.join(
        ",".join(_format_csv_cell(rng, cell) for cell in line) for line in lines
    )
    suffix = _weighted_choice(
        rng, ["", line_ending], [",surplus\n", '\n"cut sh', "\n5"], 0.06
    )
    return _weighted_choice(rng, [rng.choice(["", "﻿"]) + text + suffix], [None], 0.02)


def _format_csv_cell(rng, cell):
    text = "" if cell is None else str(cell)
    needs_quotes = any(character in text for character in '",\r\n')
    return (
        '"' + text.replace('"', '""') + '"'
        if needs_quotes or rng.random() < 0.1
        else text
    )
