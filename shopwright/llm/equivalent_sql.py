"""DuckDB reference queries that give tests the expected results, where expressible in SQL."""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)),
sites AS (SELECT source AS site, count(*) AS pages FROM documents GROUP BY source),
judged AS (
    SELECT doc_id, line, place,
        count(DISTINCT doc_id) OVER (PARTITION BY source, line) AS line_pages,
        line_pages >= 3 AND line_pages / pages > 0.02
            AND regexp_matches(line, '[^\x20\x09-\x0D]') AS dropped
    FROM lines JOIN sites ON source IS NOT DISTINCT FROM site)
SELECT doc_id, source,
    if(text IS NULL, NULL,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS text,
    count(line) AS n_lines, count(*) FILTER (dropped) AS n_dropped
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source, documents.text
"""
