"""Tests for main text extraction on stored pages and synthetic layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaymill.llm.extraction import (
    UNMARKED,
    ContentModel,
    extract_main_text,
    fit_content_model,
)
from assaymill.llm.page_blocks import parse_blocks
from assaymill.llm.queries import page_texts
from assaymill.sources.tables import table_path
from tests.comparing import assert_rows, read_stored_rows
from tests.llm.made_up import (
    assert_clashing_columns_intact,
    make_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
FIRST = make_text(70, 1)
SECOND = make_text(50, 2)
CHATTER = make_text(60, 3)
MENU_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
ARTICLE_HTML = f"<h1>A &amp; B</h1><p>{FIRST}<ul><li>one<li>two</ul><p>{SECOND} <a href='/x>y'>see <i>th</i>is</a>&#46;</p>"
ARTICLE_TEXT = f"A & B\n{FIRST}\none\ntwo\n{SECOND} see this."
HTML_FRAGMENTS = [
    *"<p> </p> <div> </div> <a> </a> <li> <b> <![x <!-- &#x <i =' w".split(),
    "w w w w",
]
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}<footer>{CHATTER}</footer></article>
        <section><article><p>{CHATTER * 4}</p></article></section></main><aside>{CHATTER}</aside>""",
    "named": f"""<body class="sidebar"><div id="cookieNotice">{CHATTER}</div><div class="page has-sidebar">
        <div class="post">{ARTICLE_HTML}</div><div class="reader-comments"><p>{CHATTER * 5}</div></div>""",
    "bare": f"<div>{MENU_HTML}</div><div>Buy it now</div><div><div>{ARTICLE_HTML}</div></div><div>{MENU_HTML}</div><div>© Someone</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>{MENU_HTML}</table>",
    "in a form": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div></form><form><label>{CHATTER}</label></form>",
    "interrupted": "<article>{}</article>".format(
        ARTICLE_HTML.replace(
            "<ul>",
            f'<div class="ad">{CHATTER}{MENU_HTML}</div><script>x="<p>no"</script><!-- <p>no --><ul>',
        )
    ),
}


@pytest.fixture(scope="module")
def model(spark, lab):
    return fit_content_model(spark.read.parquet(table_path(lab, "pages")))


def extract_expected_article(page_html):
    blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1])
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_extracts_article_text_from_stored_pages(spark, lab):
    expected = [
        (row["page_id"], row["url"], extract_expected_article(row["html"]))
        for row in read_stored_rows(lab, "pages")
    ]
    assert_rows(page_texts(spark, lab), [(*row, len(row[2])) for row in expected])


def test_extracts_articles_from_unseen_pages_without_markup_hints(scales, model):
    exact_matches = []
    for row in read_stored_rows(f"{scales}/sf0.01", "pages"):
        stripped_html = re.sub(
            r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", row["html"]
        )
        exact_matches.append(
            model.main_text(stripped_html) == extract_expected_article(row["html"])
        )
    assert np.mean(exact_matches) > 0.9


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text_from_synthetic_layouts(model, layout):
    assert (
        model.main_text(LAYOUTS[layout])
        == ContentModel().main_text(LAYOUTS[layout])
        == ARTICLE_TEXT
    )


def test_fitting_on_labelled_pages_updates_weights(spark):
    render_page = "<div><p>{}</p><table><tr><td>{}</td></tr></table></div>".format
    rows = [
        (
            seed,
            render_page(make_text(80, seed), make_text(6, -seed)),
            make_text(80, seed),
        )
        for seed in range(1, 60)
    ]
    fitted = fit_content_model(
        spark.createDataFrame(rows, "page_id long, html string, gold string"),
        main_text="gold",
    )
    assert fitted.main_text(render_page(FIRST, "six more words in a table")) == FIRST
    assert (
        ContentModel().main_text(render_page(FIRST, "six more words in a table"))
        != FIRST
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_best_region_maximizes_score_on_malformed_html(fragments):
    blocks = parse_blocks(" ".join(fragments))
    model = ContentModel()

    def score_region(region):
        token_kinds = [
            (n, kind)
            for n in region
            for kind in ["word"] * blocks[n].words + blocks[n].inside
        ]
        token_kinds += [(n, kind) for n in region[1:] for kind in blocks[n].before]
        return sum(
            model.weight(UNMARKED, blocks[n].is_menu, kind) for n, kind in token_kinds
        )

    best_score = max(
        score_region(range(start, stop))
        for stop in range(len(blocks) + 1)
        for start in range(stop + 1)
    )
    assert score_region(
        model.best_region(blocks, [UNMARKED] * len(blocks))
    ) == pytest.approx(best_score)


def test_handles_edge_case_rows(spark, model):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "no \t markup 😀": "no markup 😀",
    }
    cases |= {
        "<p>a<br>b<script>c": "a\nb",
        "a" + "<a b='" * 100_001: "a",
        "&#" + "9" * 5000: "\ufffd",
    }
    cases["<article>" + "<div>word" * 50_000] = "\n".join(["word"] * 50_000)
    df = with_clashing_columns(
        spark.createDataFrame([(None, None, page) for page in cases] * 2, PAGES_SCHEMA),
        "text",
    )
    rows = extract_main_text(df, model).collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in cases.values()
    ] * 2
    assert_clashing_columns_intact(rows)
    assert extract_main_text(df.limit(0), fit_content_model(df.limit(0))).count() == 0
