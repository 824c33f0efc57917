"""DuckDB reference queries that compute corpus results from raw words, without hashing. IDs must be unique."""

from string import ascii_lowercase, ascii_uppercase


def _shingles_sql(text_expr: str) -> str:
    """Build a query for ``doc_id, word, place, n_words, shingle``: each word starts a shingle of up to five words."""
    return rf"""
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS shingle
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
            FROM (SELECT doc_id, regexp_extract_all({text_expr}, '[^\x20\x09-\x0D]+') AS words FROM documents)
        )
    """


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
    WITH RECURSIVE
    windows AS ({_shingles_sql(f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")}),
    shingles AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles
        FROM (SELECT DISTINCT doc_id, shingle FROM windows WHERE place <= greatest(n_words - 4, 1))
    ),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
    ),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION
        SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
    )
    SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
    LEFT JOIN (SELECT DISTINCT doc_id, n_shingles FROM shingles) USING (doc_id)
"""

WORD_COUNTS_SQL = rf"""
    WITH
    windows AS MATERIALIZED ({_shingles_sql("text")}),
    sizes AS (SELECT doc_id, count(*) AS n_words, sum(length(word))::BIGINT AS word_chars FROM windows GROUP BY doc_id),
    repeated AS (
        SELECT doc_id, place FROM windows
        WHERE place <= n_words - 4
        QUALIFY count(*) OVER (PARTITION BY doc_id, shingle) > 1
    ),
    repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
        FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM repeated)
        GROUP BY doc_id
    ),
    doubles AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
        FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
        GROUP BY doc_id
    ),
    counts AS (
        SELECT
            doc_id,
            coalesce(n_words, 0) AS n_words,
            coalesce(word_chars, 0) AS word_chars,
            len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
            coalesce(n_dup_lines, 0) AS n_dup_lines,
            coalesce(n_repeat_words, 0) AS n_repeat_words
        FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN repeats USING (doc_id) LEFT JOIN doubles USING (doc_id)
    )
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed FROM counts
"""
