"""DuckDB reference queries for `seqlake.queries.mart`."""

from seqlake.queries import cleaning_sql, networks_sql, scoring_sql
from seqlake.queries.shared_sql import gene, ratio

SEQUENCE_FACTS = f"""
SELECT country, region, collection_year, segment, subtype, host, count(*) AS sequences,
    {ratio("sum(length(seq))", "count(*)", 1)} AS mean_length,
    {ratio(f"sum((100 * {cleaning_sql.GC_PERCENT})::INT)", "100 * count(*)", 2)} AS mean_gc
FROM curated_sequences WHERE segment IS NOT NULL GROUP BY ALL
"""

SEGMENT_DIMENSION = f"""
SELECT segment, {gene("segment")} AS gene,
    [
        'polymerase basic 2', 'polymerase basic 1', 'polymerase acidic', 'hemagglutinin',
        'nucleoprotein', 'neuraminidase', 'matrix', 'nonstructural'
    ][segment] AS full_name,
    if(segment IN (4, 6), 'surface', 'internal') AS gene_group, count(accession) AS sequences,
    {ratio("100 * count(accession)", "SELECT count(*) FROM curated_sequences", 2)} AS pct
FROM (SELECT unnest(range(1, 9))::INT AS segment) LEFT JOIN curated_sequences USING (segment)
GROUP BY segment
"""

SUBTYPE_DIMENSION = r"""
SELECT subtype, count(*) AS sequences, min(collection_year) AS first_year,
    max(collection_year) AS last_year, count(DISTINCT country) AS countries,
    try_cast(regexp_extract(subtype, 'H(\d+)', 1) AS INT) AS h_number,
    try_cast(regexp_extract(subtype, 'N(\d+)', 1) AS INT) AS n_number
FROM curated_sequences WHERE subtype IS NOT NULL GROUP BY subtype
"""

COUNTRY_DIMENSION = """
SELECT country, region, count(*) AS sequences, count(DISTINCT subtype) AS subtypes,
    min(collection_year) AS first_year, max(collection_year) AS last_year
FROM curated_sequences WHERE country IS NOT NULL GROUP BY country, region
"""

YEARLY_SUBTYPES = """
WITH chosen AS (
    SELECT subtype, row_number() OVER (ORDER BY count(*) DESC, subtype)::INT AS position
    FROM curated_sequences WHERE subtype IS NOT NULL GROUP BY subtype QUALIFY position <= 6
),
years AS (
    SELECT DISTINCT collection_year FROM curated_sequences JOIN chosen USING (subtype)
    WHERE collection_year IS NOT NULL
)
SELECT collection_year, subtype, position, count(accession) AS sequences
FROM (SELECT * FROM years, chosen) LEFT JOIN curated_sequences USING (collection_year, subtype)
GROUP BY ALL
"""

RANKINGS = f"""
WITH cells AS (
    SELECT unnest(['country', 'subtype', 'region']) AS dimension,
        unnest([country, subtype, region]) AS name
    FROM curated_sequences
),
totals AS (
    SELECT dimension, if(dimension = 'region', count(name), count(*)) AS total FROM cells
    GROUP BY dimension
)
SELECT dimension, name,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, name)::INT AS position,
    count(*) AS sequences, {ratio("100 * count(*)", "total", 1)} AS pct
FROM cells JOIN totals USING (dimension) WHERE name IS NOT NULL GROUP BY dimension, name, total
QUALIFY dimension = 'region' OR position <= if(dimension = 'country', 15, 12)
"""

_PUBLISHED_TABLE_QUERIES = {
    "fact_sequences": SEQUENCE_FACTS,
    "dim_segment": SEGMENT_DIMENSION,
    "dim_subtype": SUBTYPE_DIMENSION,
    "dim_country": COUNTRY_DIMENSION,
    "quality_gate_ledger": cleaning_sql.QUALITY_GATE_LOSSES,
    "label_provenance": cleaning_sql.LABEL_SOURCES,
    "classifier_metrics": scoring_sql.MODEL_METRICS,
    "mart_candidates": scoring_sql.CANDIDATE_COUNTS,
    "mart_imputation": scoring_sql.IMPUTATION_COUNTS,
    "country_centrality": networks_sql.COUNTRY_SCORES,
    "lineage_centrality": f"{networks_sql.LINEAGE_SCORES} LIMIT 500",
    "country_spread_edges": f"{networks_sql.SPREAD_EDGES} LIMIT 2000",
}

PUBLISHED_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in _PUBLISHED_TABLE_QUERIES.items()
)

REGIONAL_SHIFTS = """
WITH shares AS (
    SELECT region, collection_year AS year, subtype, count(*) AS n,
        100 * n / sum(n) OVER (PARTITION BY region, year) AS pct,
        row_number() OVER (PARTITION BY region, year ORDER BY n DESC, subtype) = 1 AS leads
    FROM curated_sequences
    WHERE region IS NOT NULL AND year IS NOT NULL AND subtype IS NOT NULL GROUP BY 1, 2, 3
), years AS (
    SELECT region, year, lag(year) OVER (PARTITION BY region ORDER BY year) AS previous_year
    FROM shares GROUP BY 1, 2
), listed AS (
    SELECT DISTINCT years.*, subtype FROM years JOIN shares USING (region)
    WHERE shares.year IN (years.year, previous_year)
)
SELECT region, year AS collection_year, subtype, coalesce(n, 0) AS sequences,
    coalesce(pct, 0) AS share_pct, coalesce(leads, false) AS is_dominant, previous_year,
    if(previous_year IS NULL, NULL, coalesce(earlier, 0)) AS previous_share_pct
FROM listed LEFT JOIN shares USING (region, year, subtype)
LEFT JOIN (SELECT region, year AS previous_year, subtype, pct AS earlier FROM shares)
    USING (region, previous_year, subtype)
"""
