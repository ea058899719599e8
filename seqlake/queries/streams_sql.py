"""DuckDB reference queries for the final tables produced by `seqlake.queries.streams`."""

from seqlake.queries.shared_sql import explode_kmers

RECORD_CHECKSUMS = """
SELECT record_id, file_name, length(raw_text)::INT AS characters, sha256(raw_text) AS sha256
FROM fasta_records
"""

KMER_TOTALS = f"""
WITH letters AS (SELECT accession, seq FROM curated_sequences)
SELECT kmer, count(*) AS occurrences, count(DISTINCT accession) AS records
FROM ({explode_kmers("letters", 8)}) GROUP BY kmer
"""

LINEAGE_FIRST_SEEN = """
SELECT lineage_id, country, min(collection_year) AS first_year, max(collection_year) AS last_year,
    count(*) AS records, first(accession ORDER BY collection_year, accession) AS first_accession
FROM lineage_members WHERE country IS NOT NULL AND collection_year IS NOT NULL GROUP BY ALL
"""
