"""Tests for the corpus pipeline on synthetic tables with known cases for each stage to remove."""

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.made_up import (
    assert_clashing_columns_intact,
    documents,
    mutate_text,
    make_text,
    with_clashing_columns,
)

CLEAN, JUNK = range(120), range(120, 160)
COPY, NEAR_COPY, LEAK, ONLY_NOTICE = range(160, 164)
NOTICE = make_text(60, 9000)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    question = make_text(20, 9001)
    texts = [make_text(40 + 3 * n, n) + f"\n{NOTICE}" * (n % 5 == 1) for n in CLEAN]
    texts += [make_text(50 + n, n).replace(" ", "$$$ ") for n in JUNK]
    texts += [
        texts[50],
        mutate_text(texts[100], 2, 0),
        f"{make_text(100, 9002)} {question}",
        NOTICE,
    ]
    documents(spark, texts, [f"site{n}" for n in range(12)]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(n, int(n in CLEAN)) for n in (*CLEAN, *JUNK)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    schema = docs_df.dtypes
    remaining_ids = set(range(164))
    for (_, stage_fn), removed_ids in zip(
        STAGES, [JUNK, [ONLY_NOTICE], [COPY, NEAR_COPY], [LEAK]]
    ):
        docs_df = stage_fn(spark, docs_df, corpus).checkpoint()
        remaining_ids -= set(removed_ids)
        assert docs_df.dtypes == schema and sorted(
            row.doc_id for row in docs_df.collect()
        ) == sorted(remaining_ids)
    assert all(
        row.text == make_text(40 + 3 * row.doc_id, row.doc_id)
        for row in docs_df.collect()
    )
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())


def test_keeps_one_copy_of_article_duplicated_across_all_sites(spark, corpus):
    article = f"{make_text(150, 9003)}\n{make_text(150, 9004)}"
    docs_df = documents(spark, [article] * 24, [f"site{n}" for n in range(12)])
    for _, stage_fn in STAGES[:-1]:
        docs_df = stage_fn(spark, docs_df, corpus).checkpoint()
    assert [(row.doc_id, row.text) for row in docs_df.collect()] == [(0, article)]


def test_run_outputs_stream_of_clean_documents(spark, corpus):
    stream = run(spark, corpus).collect()
    assert {row.doc_id for row in stream} <= set(CLEAN) and {
        row.epoch for row in stream
    } == {0, 1}
    assert sum(row.size for row in stream) == pytest.approx(
        1.5 * sum(40 + 3 * n for n in CLEAN), rel=0.02
    )


@pytest.mark.parametrize("name, function", STAGES, ids=dict(STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus, name, function):
    texts = [
        make_text(200, 1),
        make_text(200, 1),
        make_text(200, 2),
        None,
        "",
        make_text(80_000, 3),
    ]
    docs_df = documents(spark, texts, ["site", "site", None], ids=[1, 1, None, 3, 4, 5])
    input_df = with_clashing_columns(
        docs_df,
        "n_lines",
        "n_words",
        "contaminated",
        "statistics",
        "target",
        "positions",
    )
    result_df = function(spark, input_df, corpus)
    result_rows = result_df.collect()
    assert {1, None} <= {row.doc_id for row in result_rows}
    assert_clashing_columns_intact(result_rows)
    assert name == "source_mixing" or result_df.dtypes == input_df.dtypes
    assert function(spark, input_df.limit(0), corpus).count() == 0
