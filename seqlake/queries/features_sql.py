"""DuckDB SQL equivalents of the queries in `seqlake.queries.features`."""

from seqlake.queries.cleaning_sql import parsed
from seqlake.queries.shared_sql import UNIQUE_SEQUENCES, explode_kmers

RAW_KMER_COUNTS = f"""
WITH letters AS MATERIALIZED (SELECT seq FROM ({parsed("fasta_records")}))
SELECT kmer, count(*) AS n FROM ({explode_kmers("letters", 8)}) GROUP BY kmer
"""

WINDOW_SUMMARY = f"""
WITH letters AS (SELECT accession, seq FROM curated_sequences),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY accession, kmer) AS n FROM ({explode_kmers("letters", 8)})
),
summaries AS (
    SELECT accession, count(*) AS windows, count(DISTINCT kmer) AS different,
        min_by(kmer, place, 5) AS earliest, min_by(kmer, (-n, kmer)) AS top_kmer, max(n) AS most
    FROM counted GROUP BY accession
)
SELECT accession, coalesce(windows, 0)::INT AS kept,
    (greatest(length(seq) - 7, 0) - kept)::INT AS dropped,
    coalesce(different, 0)::INT AS distinct_kmers, coalesce(earliest, []) AS first_kmers, top_kmer,
    coalesce(most, 0)::INT AS top_count
FROM letters LEFT JOIN summaries USING (accession)
"""

DISTINCT_KMERS = f"""
WITH letters AS (
    SELECT unnest([4, 6, 8, 10]) AS k, coalesce(segment, -1) AS segment, seq FROM curated_sequences
)
SELECT k, segment, count(kmer) AS windows, count(DISTINCT kmer) AS distinct_estimate
FROM (SELECT DISTINCT k, segment FROM letters)
LEFT JOIN ({explode_kmers("letters", "k")}) USING (k, segment) GROUP BY k, segment
"""


def build_tfidf_ctes(sequences_sql: str, fit_predicate: str, widths: str = "8") -> str:
    """Build a WITH clause defining ``sequences``, ``counts``, ``vocabulary`` and ``weights``."""
    return f"""
    WITH sequences AS (SELECT *, {fit_predicate} AS is_fitted FROM ({sequences_sql})),
    letters AS (SELECT unnest([{widths}]) AS k, accession, is_fitted, seq FROM sequences),
    counts AS (
        SELECT k, accession, is_fitted, kmer, count(*) AS n FROM ({explode_kmers("letters", "k")})
        GROUP BY ALL
    ),
    frequencies AS (
        SELECT k, kmer, sum(n)::BIGINT AS occurrences, count(*) AS df FROM counts WHERE is_fitted
        GROUP BY k, kmer HAVING df >= 2
    ),
    vocabulary AS (
        SELECT *, ln((SELECT count(*) + 1 FROM sequences WHERE is_fitted) / (df + 1)) AS idf,
            row_number() OVER (PARTITION BY k ORDER BY occurrences DESC, kmer)::INT - 1
                AS kmer_index
        FROM frequencies QUALIFY kmer_index < 262144
    ),
    entries AS (SELECT * FROM counts JOIN vocabulary USING (k, kmer)),
    weights AS (
        SELECT accession, kmer,
            n * idf / sqrt(sum((n * idf) ^ 2) OVER (PARTITION BY accession)) AS weight
        FROM entries WHERE idf > 0
    )
    """


_STORE_CTES = build_tfidf_ctes(UNIQUE_SEQUENCES, "segment IS NOT NULL")
_MULTI_K_STORE_CTES = build_tfidf_ctes(
    UNIQUE_SEQUENCES, "segment IS NOT NULL", "4, 6, 8, 10"
)
_WEIGHT_SUMMARY = """
    count(weight)::INT AS nonzeros, coalesce(sum(weight), 0) AS weight_sum,
    coalesce(max(weight), 0) AS weight_max
"""

VOCABULARY = (
    f"{_STORE_CTES} SELECT kmer, kmer_index, occurrences, df, idf FROM vocabulary"
)

COUNT_VECTORS = f"""
{_STORE_CTES}
SELECT accession, (SELECT count(*)::INT FROM vocabulary) AS vector_size,
    coalesce(list(kmer_index ORDER BY kmer_index) FILTER (n > 0), []) AS indices,
    coalesce(list(n::INT ORDER BY kmer_index) FILTER (n > 0), []) AS counts
FROM sequences LEFT JOIN entries USING (accession) WHERE sequences.is_fitted GROUP BY accession
"""

LABELLED_VECTORS = f"""
{_STORE_CTES}
SELECT accession, segment, copies, {_WEIGHT_SUMMARY}
FROM sequences LEFT JOIN weights USING (accession) WHERE is_fitted GROUP BY ALL
"""

UNLABELLED_VECTORS = f"""
{_STORE_CTES},
misses AS (SELECT accession, sum(n) AS n FROM counts ANTI JOIN vocabulary USING (kmer) GROUP BY ALL)
SELECT accession, {_WEIGHT_SUMMARY}, coalesce(misses.n, 0)::INT AS unknown_windows
FROM sequences LEFT JOIN weights USING (accession) LEFT JOIN misses USING (accession)
WHERE NOT is_fitted GROUP BY ALL
"""

STORE_SIZES = f"""
{_MULTI_K_STORE_CTES}
SELECT k, (4 ^ k)::BIGINT AS dimensions, count(*) AS vocabulary_size,
    (SELECT count(*) FROM sequences WHERE is_fitted) AS vectors,
    sum(occurrences)::BIGINT AS covered_windows
FROM vocabulary GROUP BY k
"""

VECTOR_SPARSITY = f"""
{_MULTI_K_STORE_CTES},
sizes AS (
    SELECT k, count(kmer)::INT AS n FROM letters LEFT JOIN entries USING (k, accession)
    WHERE letters.is_fitted GROUP BY k, accession
)
SELECT k, count(*) AS vectors, min(n) AS min_entries, max(n) AS max_entries,
    avg(n) AS mean_entries, sum(n)::BIGINT AS total_entries, 100 * avg(n) / 4 ^ k AS density_pct,
    8 * total_entries AS sparse_bytes, 4 * vectors * (4 ^ k)::BIGINT AS dense_bytes
FROM sizes GROUP BY k
"""
