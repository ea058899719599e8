"""DuckDB reference queries for `seqlake.queries.lineages`."""

from seqlake.queries.shared_sql import LABELLED_SEQUENCES, gene, ratio, explode_kmers

SIMILAR_PAIRS = f"""
WITH letters AS (SELECT accession, segment, seq FROM ({LABELLED_SEQUENCES})),
sets AS (SELECT DISTINCT accession, segment, kmer FROM ({explode_kmers("letters", 8)})),
sized AS (SELECT *, count(*) OVER (PARTITION BY accession) AS size FROM sets),
compared AS (
    SELECT a.accession AS src, b.accession AS dst, segment, count(*)::INT AS shared_kmers,
        (a.size + b.size - count(*))::INT AS union_kmers
    FROM sized AS a JOIN sized AS b USING (segment, kmer) WHERE a.accession < b.accession
    GROUP BY a.accession, b.accession, segment, a.size, b.size
)
SELECT *, {ratio("shared_kmers", "union_kmers", 4)} AS similarity FROM compared
WHERE 10 * shared_kmers >= 9 * union_kmers
"""

NEAREST_PAIRS = f"""
SELECT src, dst, segment, similarity FROM ({SIMILAR_PAIRS})
QUALIFY row_number() OVER (PARTITION BY src ORDER BY shared_kmers / union_kmers DESC, dst) <= 20
"""


def _build_components_sql(edges_sql: str) -> str:
    """Build connected components SQL that propagates labels from local-minimum vertices."""
    return f"""
    WITH RECURSIVE links AS ({edges_sql}),
    arcs AS (SELECT segment, src, dst FROM links UNION SELECT segment, dst, src FROM links),
    reached(segment, src, origin) AS (
        SELECT segment, src, src FROM arcs GROUP BY segment, src HAVING src < min(dst)
        UNION SELECT segment, dst, origin FROM reached JOIN arcs USING (segment, src)
        WHERE origin < dst
    ),
    degrees AS (SELECT segment, src, count(*) AS degree FROM arcs GROUP BY ALL),
    named AS (
        SELECT segment, src, 'S_' || segment || '_' || min(origin) AS lineage_id FROM reached
        GROUP BY segment, src
    )
    SELECT segment, src AS accession, lineage_id,
        count(*) OVER (PARTITION BY lineage_id) AS members, degree
    FROM named JOIN degrees USING (segment, src)
    """


CONNECTED_COMPONENTS = _build_components_sql("SELECT * FROM similarity_links")

SEQUENCE_LINEAGES = f"""
SELECT twin.accession, lineage_id, found.segment
FROM ({_build_components_sql(NEAREST_PAIRS)}) AS found
JOIN curated_sequences USING (accession) JOIN curated_sequences AS twin USING (seq)
"""

PRUNED_EDGES = """
WITH nearest AS (
    SELECT src, dst, segment, similarity,
        row_number() OVER (PARTITION BY segment, src ORDER BY similarity DESC, dst)::INT AS position
    FROM (SELECT DISTINCT * FROM similarity_links) QUALIFY position <= 20
)
SELECT * FROM nearest
QUALIFY row_number() OVER (PARTITION BY segment ORDER BY similarity DESC, src, dst) <= 3000000
"""

EDGE_SUMMARY = f"""
WITH links AS (SELECT DISTINCT * FROM similarity_links),
ends AS (SELECT segment, unnest([src, dst]) AS accession FROM links),
degrees AS (SELECT segment, count(*) AS degree FROM ends GROUP BY segment, accession)
SELECT segment, {gene("segment")} AS gene, count(*) AS vertices,
    sum(degree)::BIGINT // 2 AS edges, vertices * (vertices - 1) // 2 AS all_pairs,
    all_pairs / edges AS saving, max(degree) AS max_degree
FROM degrees GROUP BY segment
"""

SIZE_HISTOGRAM = """
WITH sizes AS (SELECT lineage_id, count(*) AS n FROM lineage_members GROUP BY lineage_id)
SELECT CASE WHEN n > 100 THEN '>100' WHEN n > 20 THEN '21-100' WHEN n > 5 THEN '6-20'
        WHEN n > 1 THEN '2-5' ELSE '1' END AS size_class,
    count(*) AS lineages, sum(n)::BIGINT AS members,
    first(lineage_id ORDER BY n DESC, lineage_id) AS largest_lineage, max(n) AS largest_size
FROM sizes GROUP BY size_class
"""

HOST_JUMPS = """
WITH hosts AS (
    SELECT lineage_id, segment, host, min(collection_year) AS year, count(*) AS n
    FROM lineage_members WHERE host IS NOT NULL AND collection_year IS NOT NULL GROUP BY ALL
),
origins AS (SELECT * FROM hosts QUALIFY year = min(year) OVER (PARTITION BY lineage_id))
SELECT lineage_id, origins.host AS from_host, hosts.host AS to_host, segment,
    origins.year AS from_year, hosts.year AS to_year, hosts.n AS to_records
FROM origins JOIN hosts USING (lineage_id, segment) WHERE hosts.year > origins.year
"""

REGIONAL_ORIGINS = f"""
WITH regions AS (
    SELECT lineage_id, region, min(collection_year) AS year FROM lineage_members
    WHERE collection_year IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT own.region, own.year - min(other.year) AS behind
    FROM regions AS own JOIN regions AS other USING (lineage_id) WHERE own.region <> other.region
    GROUP BY lineage_id, own.region, own.year
)
SELECT region, count(*) AS shared_lineages, count(*) FILTER (behind < 0) AS originated,
    {ratio("100 * originated", "count(*)", 1)} AS originated_pct,
    {ratio("sum(greatest(behind, 0))", "count(*)", 2)} AS lag_years
FROM compared GROUP BY region
"""

SEGMENT_COVERAGE = f"""
SELECT segment, {gene("segment")} AS gene, count(*) AS archive_vertices,
    count(*) * (count(*) - 1) // 2 AS all_pairs, coalesce(sum(degree) // 2, 0)::BIGINT AS edges,
    count(lineage_id) AS linked_vertices, count(DISTINCT lineage_id) AS lineages,
    100 * (count(*) - count(lineage_id)) / count(*) AS unlinked_pct
FROM ({LABELLED_SEQUENCES}) LEFT JOIN ({_build_components_sql(NEAREST_PAIRS)}) USING (segment, accession)
GROUP BY segment HAVING count(*) > 1
"""
