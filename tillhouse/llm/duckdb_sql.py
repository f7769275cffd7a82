"""Independent DuckDB SQL reference implementations of the deterministic corpus queries, for tests."""

import string


def _tokenise_sql(text_expr: str) -> str:
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+')"


_LOWERCASE_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

JACCARD_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' ')
        )) AS shingle
        FROM (SELECT doc_id, {_tokenise_sql(_LOWERCASE_TEXT_SQL)} AS words FROM documents) WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGES = f"""
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
           unnest(list_transform(
               range(1, len(words) - 48), lambda i: array_to_string(words[i:i + 49], ' ')
           )) AS passage
    FROM (SELECT doc_id, {_tokenise_sql("text")} AS words FROM documents)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM placed
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
