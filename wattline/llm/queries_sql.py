"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


_WORDS = rf"""
regexp_extract_all({_lower("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

URL_VERDICTS = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
urls AS (
    SELECT
        page_id,
        {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words FROM benchmark),
item_windows AS (
    SELECT DISTINCT item, n, array_to_string(words[i : i + n - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - n + 2)) AS i
        FROM (SELECT *, least(len(words), 10) AS n FROM items WHERE len(words) > 0)
    )
),
texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
positions AS (
    SELECT
        doc_id, i,
        list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
            AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts)
),
hits AS (
    SELECT doc_id, item, unnest(range(i, i + n)) AS position
    FROM (
        SELECT doc_id, i, n, array_to_string(ahead[1 : n], ' ') AS phrase
        FROM positions, (SELECT DISTINCT n FROM item_windows)
    )
    JOIN item_windows USING (n, phrase)
)
SELECT
    doc_id,
    any_value(n_words) AS n_words,
    count(DISTINCT position) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT
        doc_id, number, lead(number, 2) OVER onward AS last_number,
        [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM (
        SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content FROM lines
    )
    WHERE content <> ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(number, last_number + 1)) AS number, true AS is_cut
    FROM (
        FROM windows
        WHERE last_number IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, number) > 1
    )
)
SELECT
    doc_id,
    CASE WHEN count(line) > 0 THEN
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_cut IS NULL), '')
    END AS text,
    count(line) AS n_lines,
    count(is_cut) AS n_removed_lines
FROM (SELECT doc_id FROM documents)
LEFT JOIN lines USING (doc_id)
LEFT JOIN covered USING (doc_id, number)
GROUP BY doc_id
"""
