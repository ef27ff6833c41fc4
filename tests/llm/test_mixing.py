"""Tests for curriculum mixing: per-source targets, repeated epochs and schedule-based ordering."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from assaymill.llm.mixing import schedule_documents, build_training_order, word_count
from assaymill.llm.queries import curriculum_mix, source_schedules
from tests.comparing import get_executed_plan, read_stored_rows
from tests.llm.made_up import (
    assert_clashing_columns_intact,
    documents,
    with_clashing_columns,
)

SIZED_DOCUMENTS_SCHEMA = "doc_id bigint, source string, size bigint"


def make_schedules(spark, weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def reference_targets(sizes, weights, volume, max_epochs):
    targets, remaining = {}, set(sizes)
    while remaining:
        scale = (volume * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if weights[source] * scale > max_epochs * sizes[source]
        }
        targets |= {
            source: min(weights[source] * scale, max_epochs * sizes[source])
            for source in capped or remaining
        }
        remaining -= capped or set(remaining)
    return targets


def test_stored_documents_meet_source_targets(spark, lab):
    docs_by_id = {row["doc_id"]: row for row in read_stored_rows(lab, "documents")}
    mix = curriculum_mix(spark, lab).collect()
    assert sorted(row.doc_id for row in mix) == sorted(docs_by_id)
    by_source = defaultdict(list)
    for row in mix:
        assert row.size == len(
            re.findall(r"[^ \t-\r]+", docs_by_id[row.doc_id]["text"] or "")
        )
        assert row.taken in (0, row.size, 2 * row.size)
        by_source[docs_by_id[row.doc_id]["source"]].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    targets = reference_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    for source, rows in by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )


def test_training_order_follows_schedules_at_every_position(
    spark, large_table_strategies
):
    weights = {
        "falling": [4.0, 0.0],
        "late": [0.0, 0.0, 1.0, 5.0],
        "paused": [2.0, 0.0, 0.0, 2.0],
        None: [1.0],
    }
    df = spark.createDataFrame(
        [(i, list(weights)[i % 4], 5 + i % 7) for i in range(2000)],
        SIZED_DOCUMENTS_SCHEMA,
    )
    scheduled_df = schedule_documents(
        df, make_schedules(spark, weights), volume=1.2, max_epochs=3
    )
    targets = {row.source: row.target for row in scheduled_df.collect()}
    ordered_df = build_training_order(scheduled_df)
    ordered_rows = ordered_df.collect()
    assert "rangepartitioning(position" in get_executed_plan(ordered_df)
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert targets["falling"] / targets[None] == pytest.approx(2)
    times = np.linspace(0, 1, 30_001)
    for source, knots in weights.items():
        cum_weights = np.cumsum(np.interp(times, np.linspace(0, 1, len(knots)), knots))
        rows = [row for row in ordered_rows if row.source == source]
        expected = np.interp(
            [row.position for row in rows],
            times,
            targets[source] * cum_weights / cum_weights[-1],
        )
        sizes = np.array([row.size for row in rows])
        assert np.abs(np.cumsum(sizes) - sizes / 2 - expected).max() < 1
        assert [row.epoch for row in rows] == sorted(row.epoch for row in rows)
    rescheduled_df = schedule_documents(
        df.repartition(3), make_schedules(spark, weights), volume=1.2, max_epochs=3
    )
    assert build_training_order(rescheduled_df).collect() == ordered_rows


def test_redistributes_excess_from_capped_sources_iteratively(spark):
    sizes = {"a": 10, "b": 100, "c": 330, "d": 1000}
    weights = {"a": 3.0, "b": 1.0, "c": 1.0, "d": 2.0}
    df = spark.createDataFrame(
        [(i, source, size) for i, (source, size) in enumerate(sizes.items())],
        SIZED_DOCUMENTS_SCHEMA,
    )
    schedules = make_schedules(
        spark, {source: [weight] for source, weight in weights.items()}
    )
    for volume in (1.5, 5):
        targets = {
            row.source: row.target
            for row in schedule_documents(df, schedules, volume, 2).collect()
        }
        assert targets == pytest.approx(reference_targets(sizes, weights, volume, 2))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", 10),
        (2, "a", None),
        (3, "a", -4),
        (4, "void", 0),
        (5, "new", 6),
    ]
    schedules = make_schedules(
        spark,
        {
            "a": [None, -1.0, float("nan"), 2.0],
            "void": [1.0],
            "absent": [9.0],
            "none": None,
        },
    )
    df = with_clashing_columns(
        spark.createDataFrame(rows, SIZED_DOCUMENTS_SCHEMA), "target", "positions"
    )
    scheduled_rows = schedule_documents(df, schedules, 2, 2).collect()
    assert Counter((row.doc_id, row.taken) for row in scheduled_rows) == Counter(
        [(1, 20), (1, 20), (None, 20), (2, 0), (3, 0), (4, 0), (5, 0)]
    )
    assert all(position > 2 / 3 for row in scheduled_rows for position in row.positions)
    assert_clashing_columns_intact(scheduled_rows)
    assert build_training_order(schedule_documents(df.limit(0), schedules)).count() == 0


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "￿", "\U00010000", None]
    schedules = source_schedules(documents(spark, ["x"] * 5, sources)).collect()
    assert {row.source: sum(row.weights) / 2 for row in schedules} == dict(
        zip(sources, [3, 1, 2, 3, 1])
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t\n\v\f\r", "a b\x1cc d", "w " * 400_000]
    assert [
        row[0] for row in documents(spark, texts).select(word_count("text")).collect()
    ] == [0, 0, 0, 2, 400_000]
