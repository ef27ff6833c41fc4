"""Tests for language identification: held-out accuracy, calibration, rejection and edge cases."""

import zlib

import numpy as np
import pytest

from assaymill.llm.languages import fit_language_model, identify_languages
from assaymill.llm.queries import document_languages
from tests.comparing import read_stored_rows
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    assert_clashing_columns_intact,
    documents,
    make_text,
    with_clashing_columns,
)

LANGUAGES = list(SYLLABLES)


def make_labelled_documents(spark, seeds, n_words):
    rows = [
        (
            seed,
            make_text(n_words, seed, LANGUAGES[seed % 3]),
            LANGUAGES[seed % 3],
            "site",
            0,
        )
        for seed in seeds
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "dd", None, None),
        (-1, "12", "ee", "", 0),
        (-2, "ka", None, "", 0),
    ]
    invalid_df = spark.createDataFrame(invalid_rows, DOCUMENTS_SCHEMA)
    return fit_language_model(
        with_clashing_columns(
            make_labelled_documents(spark, range(600), 40).union(invalid_df)
        ),
        steps=400,
    )


def test_held_out_accuracy_on_stored_documents(spark, lab):
    labels = {row["doc_id"]: row["lang"] for row in read_stored_rows(lab, "documents")}
    predictions = document_languages(spark, lab).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.95
    )


def test_single_word_scores_are_calibrated(spark, model):
    predictions = identify_languages(
        make_labelled_documents(spark, range(1000, 1900), 1), model
    ).collect()
    is_correct = np.array([row.lang_pred == row.lang for row in predictions])
    assert model.languages == LANGUAGES and is_correct.mean() > 0.95
    assert abs(np.mean([row.score for row in predictions]) - is_correct.mean()) < 0.05
    assert is_correct[[not row.rejected for row in predictions]].mean() >= 0.98


def test_rejects_unseen_language(spark, model):
    known, unknown = identify_languages(
        documents(spark, [make_text(50, 1), "λόγος και γλώσσα " * 9]), model
    ).collect()
    assert not known.rejected and unknown.rejected and unknown.lang_pred in LANGUAGES


def test_handles_edge_case_rows(spark, model):
    long_text = make_text(20_000, 1, "aa") + " " + make_text(60_000, 2, "cc")
    texts = [
        None,
        "",
        "12 + 3 \0 = ²?",
        long_text,
        make_text(9, 3, "bb").upper(),
        make_text(9, 3, "bb"),
        make_text(9, 3, "bb"),
    ]
    rows = identify_languages(
        with_clashing_columns(documents(spark, texts), "score"), model
    ).collect()
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "cc",
        "bb",
        "bb",
        "bb",
    ]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and len(
        {row.score for row in rows[4:]}
    ) == 1
    assert_clashing_columns_intact(rows)


def test_handles_empty_and_single_row_training_sets(spark):
    df = documents(spark, ["kalo mine"])
    for train_df, expected in ((df.limit(0), ("und", 0)), (df, ("aa", 1))):
        model = fit_language_model(train_df, steps=5)
        assert (
            identify_languages(df, model).select("lang_pred", "score").first()
            == expected
        )
    assert identify_languages(df.limit(0), model).count() == 0
