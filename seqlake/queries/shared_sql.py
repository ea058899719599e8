"""SQL fragments shared by the DuckDB reference queries.

The reference queries define each query's expected result, favoring clarity over scalability.
"""

WHITESPACE_PATTERN = r"[\s\v]"


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL for the ratio of two counts, rounded half up using integer arithmetic."""
    scale = 10**decimals
    scaled_numerator = f"2 * {scale} * ({numerator})::HUGEINT + ({denominator})"
    return f"(({scaled_numerator}) // nullif(2 * ({denominator}), 0) / {scale})"


def explode_kmers(table: str, k: int | str) -> str:
    """Build SQL that replaces ``seq`` with one row per ACGT-only ``kmer`` and its ``place``."""
    return f"""
    SELECT * FROM (
        SELECT * EXCLUDE (seq),
            unnest(range(1, length(seq) - {k} + 2)) AS place,
            unnest([substr(seq, i, {k}) FOR i IN range(1, length(seq) - {k} + 2)]) AS kmer
        FROM {table}
    ) WHERE trim(kmer, 'ACGT') = ''
    """


def bucket(key: str) -> str:
    return f"(('0x' || md5({key})[:8])::BIGINT % 100)::INT"


def gene(segment: str) -> str:
    return f"['PB2', 'PB1', 'PA', 'HA', 'NP', 'NA', 'M', 'NS'][{segment}]"


STRAIN = f"coalesce(nullif({trim_whitespace('isolate')}, ''), accession)"

UNIQUE_SEQUENCES = """
SELECT *, count(*) OVER (PARTITION BY seq) AS copies FROM curated_sequences
QUALIFY accession = min(accession) OVER (PARTITION BY seq)
"""

LABELLED_SEQUENCES = f"SELECT * FROM ({UNIQUE_SEQUENCES}) WHERE segment IS NOT NULL"
