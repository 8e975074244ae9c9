"""DuckDB reference queries for the corpus plans that can be expressed in SQL."""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER copies > 1 AS is_revisit,
           first_value(page_id) OVER copies AS original
    FROM payloads
    WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, original, NULL) AS refers_to
FROM ranked
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 4], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), meetings AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM meetings JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_BENCHMARK_WORDS = f"coalesce(regexp_extract_all({_LOWERED}, '{_ALPHANUMERIC}+'), [])"

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, {_BENCHMARK_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_BENCHMARK_WORDS} AS words, least(len(words), 13) AS width
    FROM benchmark WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i : i + width - 1], ' ')
                            FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM items
), text_windows AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS place,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM texts)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM text_windows JOIN item_windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), verdicts AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), trials AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, filter_order[: step - 1], '') != failed AS gone
    FROM (SELECT *, count(*) AS n FROM verdicts GROUP BY ALL), orders, range(1, 6) steps(step)
    WHERE length(filter_order) = 5
), counts AS (
    SELECT part, filter_order, step::INTEGER AS step,
           sum(if(NOT gone AND NOT fails, n, 0))::BIGINT AS kept,
           sum(if(NOT gone AND fails, n, 0))::BIGINT AS removed,
           sum(if(gone AND fails, n, 0))::BIGINT AS redundant,
           sum(if(fails AND length(failed) = 1, n, 0))::BIGINT AS unique_fails,
           sum(if(NOT gone AND fails AND quality = 1, n, 0))::BIGINT AS good_lost,
           sum(if(NOT gone AND fails AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM trials GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counts
"""
