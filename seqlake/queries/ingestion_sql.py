"""DuckDB reference queries for `seqlake.queries.ingestion`."""

from seqlake.queries.cleaning_sql import parsed
from seqlake.queries.shared_sql import ratio, trim_whitespace

DOWNLOAD_BATCHES = r"""
WITH dated AS (
    SELECT createdate_dt[:4]::INT AS year, createdate_dt[6:7]::INT AS month FROM metadata_rows
    WHERE regexp_matches(createdate_dt, '^(19|[2-9]\d)\d\d-(0[1-9]|1[0-2])')
),
years AS (
    SELECT unnest([60000, 25]) AS split_above, year, count(*) AS n FROM dated GROUP BY year
),
batches AS (
    SELECT DISTINCT split_above, 'pre1980' AS batch, DATE '1900-01-01' AS first_day,
        DATE '1979-12-31' AS last_day
    FROM years WHERE year < 1980
    UNION ALL
    SELECT split_above, year::TEXT, make_date(year, 1, 1), make_date(year, 12, 31)
    FROM years WHERE year >= 1980 AND n <= split_above
    UNION ALL
    SELECT split_above, printf('%dm%02d', year, m), make_date(year, m, 1),
        last_day(make_date(year, m, 1))
    FROM (SELECT *, unnest(range(1, 13)) AS m FROM years) WHERE year >= 1980 AND n > split_above
)
SELECT batches.*, count(year) AS records, (count(year) + 499) // 500 AS requests
FROM batches LEFT JOIN dated ON make_date(year, month, 1) BETWEEN first_day AND last_day
GROUP BY ALL
"""

FASTA_FILE_STATUS = f"""
WITH files AS (SELECT file_name, max(page_count) AS expected FROM fasta_pages GROUP BY file_name),
taken AS (
    SELECT file_name, page_no, if(ends_with(body, chr(10)), body, body || chr(10)) AS page
    FROM fasta_pages JOIN files USING (file_name)
    WHERE {trim_whitespace("body")} <> '' AND NOT contains(body, '<ERROR>')
        AND page_no BETWEEN 1 AND expected
    QUALIFY row_number() OVER (PARTITION BY file_name, page_no ORDER BY fetched_at, reply_id) = 1
),
texts AS (
    SELECT file_name, count(page) AS pages,
        if(count(page) = expected, string_agg(page, '' ORDER BY page_no), NULL) AS content
    FROM files LEFT JOIN taken USING (file_name) GROUP BY file_name, expected
)
SELECT file_name, if(content IS NULL, 'incomplete', 'landed') AS status, pages,
    len(string_split(chr(10) || content, chr(10) || '>')) - 1 AS records, sha256(content) AS sha256
FROM texts
"""

PAGE_RECORDS = f"""
WITH texts AS (
    SELECT '>' || unnest(string_split(chr(10) || body, chr(10) || '>')[2:]) AS raw_text
    FROM fasta_pages WHERE NOT contains(body, '<ERROR>')
)
SELECT accession, header, seq FROM ({parsed("texts")}) WHERE readable
"""

ACCESSION_PRESENCE = f"""
WITH fasta AS (SELECT accession, count(*) AS n FROM ({parsed("fasta_records")}) GROUP BY ALL),
meta AS (
    SELECT split_part(accver_s, '.', 1) AS accession, count(*) AS n FROM metadata_rows GROUP BY ALL
)
SELECT accession, coalesce(fasta.n, 0) AS fasta_count, coalesce(meta.n, 0) AS metadata_count,
    CASE WHEN meta.n IS NULL THEN 'fasta_only' WHEN fasta.n IS NULL THEN 'metadata_only'
        ELSE 'both' END AS presence
FROM fasta FULL JOIN meta USING (accession) WHERE accession <> ''
"""

LANDING_METRICS = f"""
WITH cells AS (
    SELECT
        unnest(['serotype_s', 'segment_s', 'host_s', 'countryfull_s', 'collectiondate_s']) AS field,
        unnest([serotype_s, segment_s, host_s, countryfull_s, collectiondate_s]) AS value
    FROM metadata_rows
)
SELECT 'filled_' || field AS metric, count(nullif({trim_whitespace("value")}, '')) AS n,
    {ratio("100 * n", "count(*)", 1)} AS pct
FROM cells GROUP BY field
UNION ALL SELECT 'fasta_files', count(DISTINCT file_name), NULL FROM fasta_records
UNION ALL SELECT 'fasta_records', count(*), NULL FROM fasta_records
UNION ALL SELECT 'metadata_files', count(DISTINCT file_name), NULL FROM metadata_rows
UNION ALL SELECT 'metadata_rows', count(*), NULL FROM metadata_rows
UNION ALL SELECT 'shared_accessions', count(*), NULL FROM ({ACCESSION_PRESENCE})
    WHERE presence = 'both'
"""

DIGIT_SEARCH_HITS = f"""
WITH searches AS (
    SELECT unnest(range(1, 9))::INT AS digit,
        regexp_extract_all(definition_s, '[0-9A-Za-z_]+') AS words
    FROM metadata_rows
),
hits AS (
    SELECT digit, count(*) FILTER (list_contains(words, digit::TEXT)) AS matches,
        count(*) AS total_rows
    FROM searches GROUP BY digit
)
SELECT *, (sum(matches) OVER () - total_rows)::BIGINT AS excess,
    {ratio("sum(matches) OVER ()", "total_rows", 2)} AS factor
FROM hits
"""
