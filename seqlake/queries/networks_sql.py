"""DuckDB reference queries for the deterministic results of `seqlake.queries.networks`."""

from seqlake.queries.lineages_sql import SEQUENCE_LINEAGES
from seqlake.queries.scoring_sql import HIGH_CONFIDENCE_ERRORS
from seqlake.queries.shared_sql import STRAIN, gene, ratio


def _pagerank_sql(edges_sql: str, iterations: int) -> str:
    """Build an unrolled PageRank query over ``edges_sql`` rows of (source, target, weight)."""
    iteration_ctes = (f"""
        step{step + 1} AS MATERIALIZED (
            SELECT vertex.id, vertex.n,
                0.15 / vertex.n + 0.85 * coalesce(sum(sender.score * portion), 0) AS score
            FROM step0 AS vertex LEFT JOIN shares ON dst = vertex.id
            LEFT JOIN step{step} AS sender ON src = sender.id GROUP BY vertex.id, vertex.n
        )""" for step in range(iterations))
    return f"""
    WITH arcs(src, dst, weight) AS MATERIALIZED ({edges_sql}),
    shares AS (SELECT *, weight / sum(weight) OVER (PARTITION BY src) AS portion FROM arcs),
    ids AS (SELECT DISTINCT unnest([src, dst]) AS id FROM arcs),
    step0 AS (SELECT id, count(*) OVER () AS n, 1 / n AS score FROM ids), {",".join(iteration_ctes)}
    SELECT id, score, row_number() OVER (ORDER BY round(n * score, 6) DESC, id)::INT AS position
    FROM step{iterations}
    """


REASSORTMENT_EDGES = """
WITH holdings AS (SELECT DISTINCT strain, lineage_id, segment FROM lineage_members)
SELECT a.lineage_id AS src, b.lineage_id AS dst, a.segment AS src_segment,
    b.segment AS dst_segment, count(*) AS strains
FROM holdings AS a JOIN holdings AS b USING (strain) WHERE a.segment < b.segment
GROUP BY ALL HAVING strains >= 2
"""

_BIDIRECTIONAL_EDGES = f"""
SELECT unnest([src, dst]) AS lineage_id, unnest([dst, src]) AS partner, strains,
    unnest([src_segment, dst_segment]) AS segment,
    unnest([dst_segment, src_segment]) AS partner_segment
FROM ({REASSORTMENT_EDGES})
"""

_NEIGHBOR_STATS = f"""
SELECT lineage_id, segment, {gene("segment")} AS gene, count(*) AS degree,
    sum(strains)::BIGINT AS total_strains, count(DISTINCT partner_segment)::INT AS partner_genes
FROM ({_BIDIRECTIONAL_EDGES}) GROUP BY ALL
"""

_UNWEIGHTED_RANKS = _pagerank_sql(
    f"SELECT lineage_id, partner, 1 FROM ({_BIDIRECTIONAL_EDGES})", 10
)
_WEIGHTED_RANKS = _pagerank_sql(
    f"SELECT lineage_id, partner, strains FROM ({_BIDIRECTIONAL_EDGES})", 20
)

MOST_CONNECTED = f"""
SELECT lineage_id, row_number() OVER (ORDER BY degree DESC, lineage_id)::INT AS position, gene,
    degree, total_strains
FROM ({_NEIGHBOR_STATS}) QUALIFY position <= 10
"""

BRIDGE_LINEAGES = f"""
SELECT lineage_id, gene, partner_genes, total_strains FROM ({_NEIGHBOR_STATS}) WHERE partner_genes >= 2
"""

LINEAGE_SCORES = f"""
SELECT lineage_id, segment, degree, score
FROM ({_NEIGHBOR_STATS}) JOIN ({_UNWEIGHTED_RANKS}) ON id = lineage_id
"""

WEIGHTED_LINEAGE_SCORES = f"""
SELECT lineage_id, segment, total_strains AS strength, score
FROM ({_NEIGHBOR_STATS}) JOIN ({_WEIGHTED_RANKS}) ON id = lineage_id
"""

RANK_AGREEMENT = f"""
WITH plain AS (SELECT * FROM ({_UNWEIGHTED_RANKS}) WHERE position <= 15),
weighted AS (SELECT * FROM ({_WEIGHTED_RANKS}) WHERE position <= 15)
SELECT id AS lineage_id, plain.position AS plain_position, weighted.position AS weighted_position,
    plain.position + weighted.position IS NOT NULL AS in_both,
    count(plain.position + weighted.position) OVER ()::INT AS overlap
FROM plain FULL JOIN weighted USING (id)
"""

CENTRAL_EDGES = f"""
WITH central AS (SELECT * FROM ({_UNWEIGHTED_RANKS}) WHERE position <= 60)
SELECT src, dst, strains, a.position AS src_position, b.position AS dst_position
FROM ({REASSORTMENT_EDGES}) JOIN central AS a ON a.id = src JOIN central AS b ON b.id = dst
"""

CANDIDATE_CENTRALITY = f"""
WITH ranks AS ({_UNWEIGHTED_RANKS}),
held AS (
    SELECT DISTINCT algorithm, strain, lineage_id
    FROM ({HIGH_CONFIDENCE_ERRORS}) JOIN lineage_members USING (strain)
),
means AS (
    SELECT algorithm, count(DISTINCT strain) AS strains, count(*) AS pairs,
        count(score) AS scored_pairs, avg(score) AS candidate_mean,
        (SELECT avg(score) FROM ranks) AS overall_mean
    FROM held LEFT JOIN ranks ON id = lineage_id GROUP BY algorithm
)
SELECT *, candidate_mean / overall_mean AS ratio FROM means
"""

SPREAD_EDGES = f"""
WITH arrivals AS (
    SELECT lineage_id, country, min(collection_year) AS year FROM lineage_members GROUP BY ALL
)
SELECT a.country AS src, b.country AS dst, count(*) AS shared_lineages,
    {ratio("sum(b.year - a.year)", "count(*)", 2)} AS lag_years
FROM arrivals AS a JOIN arrivals AS b USING (lineage_id)
WHERE a.country <> b.country AND a.year <= b.year GROUP BY ALL HAVING shared_lineages >= 3
"""

_COUNTRY_RANKS = _pagerank_sql(f"SELECT src, dst, 1 FROM ({SPREAD_EDGES})", 12)

COUNTRY_SCORES = f"SELECT id AS country, score FROM ({_COUNTRY_RANKS})"

COVERAGE_CURVE = f"""
WITH curve AS (
    SELECT id AS country, position, score,
        100 * sum(score) OVER (ORDER BY position) / sum(score) OVER () AS cumulative_pct
    FROM ({_COUNTRY_RANKS})
)
SELECT *, position <= (SELECT min(position) FROM curve WHERE round(cumulative_pct, 6) >= 80)
    AS needed
FROM curve
"""

SHORT_PATH_COUNTS = f"""
WITH RECURSIVE arcs AS MATERIALIZED (SELECT *, row_number() OVER () AS arc FROM ({SPREAD_EDGES})),
trails AS (
    SELECT src, dst, [arc] AS used FROM arcs
    UNION ALL
    SELECT trails.src, arcs.dst, list_append(used, arc)
    FROM trails JOIN arcs ON trails.dst = arcs.src
    WHERE len(used) < 3 AND NOT list_contains(used, arc)
)
SELECT src, dst, count(*) AS paths FROM trails WHERE src <> dst GROUP BY src, dst
"""

SHORTEST_PATHS = f"""
WITH RECURSIVE arcs AS MATERIALIZED ({SPREAD_EDGES}),
routes(src, dst, route) USING KEY (src, dst) AS (
    SELECT src, dst, [src, dst] FROM arcs
    UNION ALL
    SELECT routes.src, arcs.dst, min(list_append(route, arcs.dst))
    FROM routes JOIN arcs ON routes.dst = arcs.src
    WHERE routes.src <> arcs.dst AND NOT EXISTS (
        FROM recurring.routes AS known WHERE known.src = routes.src AND known.dst = arcs.dst
    )
    GROUP BY routes.src, arcs.dst
)
SELECT src, dst, len(route)::INT - 1 AS hops, route FROM routes
"""

COUNTRY_DEGREES = f"""
WITH ends AS (SELECT unnest([src, dst]) AS country, src FROM ({SPREAD_EDGES}))
SELECT country, count(*) FILTER (country = src) AS out_degree,
    count(*) FILTER (country <> src) AS in_degree, out_degree - in_degree AS balance
FROM ends GROUP BY country
"""

NETWORKS_FROM_SEQUENCES = f"""
WITH lineage_members AS MATERIALIZED (
    SELECT lineage_id, found.segment, {STRAIN} AS strain, country, collection_year
    FROM ({SEQUENCE_LINEAGES}) AS found JOIN curated_sequences USING (accession)
)
SELECT 'reassortment' AS graph, src, dst, strains AS weight, score AS src_score
FROM ({REASSORTMENT_EDGES}) JOIN ({_UNWEIGHTED_RANKS}) ON id = src
UNION ALL
SELECT 'spread', src, dst, shared_lineages, score
FROM ({SPREAD_EDGES}) JOIN ({_COUNTRY_RANKS}) ON id = src
"""

GRAPH_STORE_CONTENTS = f"""
WITH pairs AS (SELECT * FROM ({REASSORTMENT_EDGES}) ORDER BY strains DESC, src, dst LIMIT 200000),
arcs AS (SELECT * FROM ({SPREAD_EDGES}) ORDER BY shared_lineages DESC, src, dst LIMIT 50000)
SELECT DISTINCT 'lineage' AS kind, lineage_id AS src, '' AS dst, {gene("segment")} AS gene,
    NULL::BIGINT AS weight, NULL::DOUBLE AS lag_years
FROM lineage_members
UNION ALL SELECT DISTINCT 'country', unnest([src, dst]), '', NULL, NULL, NULL FROM arcs
UNION ALL SELECT 'pairs_with', src, dst, NULL, strains, NULL FROM pairs
UNION ALL SELECT 'precedes', src, dst, NULL, shared_lineages, lag_years FROM arcs
"""
