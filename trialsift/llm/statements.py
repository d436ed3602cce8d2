"""What four of the corpus jobs compute, stated as plain DuckDB SQL. The tests compare the two."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
firsts AS (
    SELECT *, CASE WHEN strlen(html) >= 100 THEN min(page_id) OVER (PARTITION BY html) END AS first
    FROM payloads
)
SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
    CASE WHEN first < page_id THEN 'revisit' ELSE 'response' END AS record_type,
    nullif(first, page_id) AS refers_to
FROM firsts
"""

_LOWER_TEXT = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WHITESPACE_DELIMITED_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_WORD}) AS words,
        least(len(words), 10) AS width
    FROM benchmark
),
grams AS (
    SELECT item_id, width,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS gram
    FROM items WHERE width > 0
),
docs AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_WORD}) AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS gram
    FROM docs JOIN (SELECT DISTINCT width FROM grams) ON width <= len(words)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS place
    FROM windows JOIN grams USING (gram)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WHITESPACE_DELIMITED_WORD}) AS words FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM docs
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGES = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WHITESPACE_DELIMITED_WORD}) AS words FROM documents
),
spelled AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS gram, count(*) OVER ahead AS width FROM spelled
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (SELECT *, width = 35 AND count(*) OVER (PARTITION BY gram) > 1 AS repeats FROM windows),
kept AS (
    SELECT doc_id, place, word FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
),
rests AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN rests USING (doc_id)
"""
