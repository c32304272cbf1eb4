"""DuckDB reference queries for the parts of `membermix.llm.queries` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


_STRIPPED_LINE_SQL = (
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

KEPT_LINES_SQL = f"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    ), judged AS (
        SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
        FROM (SELECT *, {_ascii_lower_sql(_STRIPPED_LINE_SQL)} AS key FROM lines)
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
               AS kept_sha256
    FROM judged GROUP BY doc_id
"""

# The rule-based columns of the URL filter. The verdict is null where host reputation decides.
URL_RULE_VERDICTS_SQL = f"""
    WITH located AS (
        SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ), rules (verdict, domain, prefix) AS (
        VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
               ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'),
               ('block', 'net', '/fr/')
    )
    SELECT page_id, host, path, domain || prefix AS rule, verdict
    FROM located LEFT JOIN rules
      ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
    QUALIFY 1 = row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC)
"""

# The quality columns that do not depend on the configurable threshold table.
BASE_QUALITY_COUNTS_SQL = f"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
               [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, {_WORD_PATTERN})] AS lines
        FROM documents
    ), repeated AS (
        SELECT doc_id, first_word
        FROM (
            SELECT doc_id, unnest(range(1, len(words) - 3)) AS first_word,
                   unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS phrase
            FROM split
        ) QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT first_word + step) AS n
        FROM repeated, range(5) steps (step) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
"""

JACCARD_CLUSTERS_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, unnest(
            [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
        ) AS shingle
        FROM (SELECT doc_id, regexp_extract_all({_ascii_lower_sql("text")}, {_WORD_PATTERN}) AS words FROM documents)
        WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS size
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS (
        SELECT a, b
        FROM (
            SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS common
            FROM shingles l JOIN shingles r USING (shingle) WHERE a <> b GROUP BY ALL
        ) JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
        WHERE 100 * common >= 85 * (l.size + r.size - common)
    ), reached (doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, size AS n_shingles, min(other) AS component_id,
           (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""
