"""DuckDB SQL reference implementations of two corpus queries. Not designed to run at scale."""

TEXTS_WITHOUT_CROSS_SITE_LINES = r"""
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, source, text, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS words
    FROM (
        SELECT place, source, md5(text) AS digest, unnest(lines) AS line, unnest(range(len(lines))) AS number
        FROM numbered
    )
), boilerplate AS (
    SELECT words FROM lines WHERE words <> '' GROUP BY words
    HAVING count(DISTINCT source) >= 10 AND count(DISTINCT digest) >= 10
), kept AS (
    SELECT place, string_agg(line, chr(10) ORDER BY number) AS text, count(*) AS lines
    FROM lines ANTI JOIN boilerplate USING (words) GROUP BY place
)
SELECT doc_id,
    CASE WHEN numbered.text IS NOT NULL THEN coalesce(kept.text, '') END AS text,
    coalesce(len(numbered.lines), 0) AS n_lines,
    coalesce(len(numbered.lines), 0) - coalesce(kept.lines, 0) AS n_lines_removed
FROM numbered LEFT JOIN kept USING (place)
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAPS = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), windows AS (
    SELECT item, width,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM items WHERE width > 0
), passages AS (
    SELECT place, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT place, item, unnest(range(start, start + width)) AS word FROM passages JOIN windows USING (passage)
), found AS (
    SELECT place, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item))) AS items FROM hits GROUP BY place
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (place)
"""
