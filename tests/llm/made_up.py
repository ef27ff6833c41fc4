"""Synthetic documents for the corpus tests. All words are invented."""

import random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po ve da".split(),
    "bb": "sch ung tz pf ber ach keit ö zu lich".split(),
    "cc": "ña ción ll ez ado que ía rr jo mente".split(),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row id key node cell found digest line lines site slice turn offset middle weights block guess label x y "
    "stays draw place _key0 _salt a.b"
).split()


def words(count, seed, language="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(count)
    ]


def make_text(n_words, seed, language="aa"):
    return " ".join(words(n_words, seed, language))


def mutate_text(text, n_edits, seed):
    rng, tokens = random.Random(seed), text.split(" ")
    for i in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}x{i}"
    return " ".join(tokens)


def documents(spark, texts, sources=("site",), ids=None):
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (
            doc_id,
            text,
            "aa",
            sources[i % len(sources)],
            None if text is None else len(text),
        )
        for i, (doc_id, text) in enumerate(zip(ids, texts))
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df, *extra):
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in (*CLASHING_COLUMNS, *extra)
            if name not in df.columns
        ),
    )


def assert_clashing_columns_intact(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )
