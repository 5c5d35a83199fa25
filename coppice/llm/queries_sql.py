"""DuckDB SQL reference implementations of selected queries in ``coppice.llm.queries``."""

EXACT_DUPLICATES = r"""
SELECT doc_id, first(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(squeezed) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
WINDOW copies AS (
    PARTITION BY squeezed ORDER BY size DESC, doc_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number,
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM lines WHERE words > 0
), ahead AS (
    SELECT doc_id, number, list(content) OVER next AS contents, list(number) OVER next AS numbers,
        list(words) OVER next AS counts
    FROM filled
    WINDOW next AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT * FROM (SELECT *, generate_subscripts(counts, 1) AS size FROM ahead)
    WHERE size = 3 OR list_sum(counts[:size]) >= 50
    QUALIFY row_number() OVER (PARTITION BY contents[:size] ORDER BY doc_id, number) > 1
), deleted AS (
    SELECT DISTINCT doc_id, unnest(generate_series(number, numbers[size])) AS number, true AS gone
    FROM later
    UNION
    SELECT doc_id, number, true FROM filled
    QUALIFY count(DISTINCT doc_id) OVER (PARTITION BY content) >= 10
        AND row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
), rest AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_deleted,
        string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL) AS joined
    FROM lines LEFT JOIN deleted USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, if(n_deleted = 0, text, coalesce(joined, '')) AS text, n_lines, n_deleted
FROM documents JOIN rest USING (doc_id)
"""
