"""DuckDB reference SQL for cross-checking the corpus queries that can be expressed in SQL."""

from marginwise.llm.queries import URL_RULES
from marginwise.llm.url_filter import BLOCKED_KEYWORDS

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

URL_FILTER_SQL = rf"""
WITH addresses AS (
    SELECT row_number() OVER () AS line, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule,
       coalesce(r.verdict, CASE WHEN list_has_any(
           regexp_split_to_array(regexp_extract(a.host, '^(.*)\..', 1), '[.-]'),
           {list(BLOCKED_KEYWORDS)}
       ) THEN 'block' ELSE 'allow' END) AS verdict
FROM addresses a
LEFT JOIN ({URL_RULES}) r
    ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (
    PARTITION BY line ORDER BY length(r.host || r.path) DESC, r.verdict DESC
) = 1
"""
