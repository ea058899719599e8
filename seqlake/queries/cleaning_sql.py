"""DuckDB SQL equivalents of the queries in `seqlake.queries.cleaning`."""

from seqlake.queries.shared_sql import (
    WHITESPACE_PATTERN,
    STRAIN,
    ratio,
    trim_whitespace,
)
from seqlake.schemas import METADATA_FIELDS

_LEFT_WORD_BOUNDARY = r"(?i)(?:^|[^\pL\p{Nd}_])"
_RIGHT_WORD_BOUNDARY = r"(?:$|[^\pL\p{Nd}_])"

# Regex patterns matching the gene names of segments 1 to 8 in FASTA headers.
_HEADER_GENE_PATTERNS = {
    1: "PB2|polymerase basic 2",
    2: "PB1|polymerase basic 1",
    3: "PA|polymerase acidic",
    4: "HA|hemagglutinin|haemagglutinin",
    5: "NP|nucleoprotein|nucleocapsid",
    6: "NA|neuraminidase",
    7: "M1|M2|MP|matrix",
    8: "NS1|NS2|nonstructural|non-structural",
}
_MATCHED_SEGMENTS = " || ".join(
    f"if(regexp_matches(spaced, '{_LEFT_WORD_BOUNDARY}({pattern}){_RIGHT_WORD_BOUNDARY}'), [{segment}], [])"
    for segment, pattern in _HEADER_GENE_PATTERNS.items()
)

GC_PERCENT = ratio(
    "100 * (length(seq) - length(translate(seq, 'GC', '')))",
    "greatest(length(seq), 1)",
    2,
)


def parsed(table: str) -> str:
    """Build SQL that parses ``raw_text`` in ``table`` into header fields, sequence and metrics."""
    return rf"""
    SELECT *,
        {trim_whitespace("string_split(raw_text, chr(10))[1][2:]")} AS header,
        regexp_extract(header, '^[^\s\v]*') AS accver,
        nullif(split_part(accver, '.', 1), '') AS accession,
        accession IS NOT NULL AND length({trim_whitespace("raw_text[2:]")}) > 20 AS readable,
        upper(regexp_replace(regexp_replace(raw_text, '^[^\n]*', ''), '{WHITESPACE_PATTERN}', '', 'g')) AS seq,
        length(seq)::INT AS seq_length,
        length(regexp_replace(seq, '[^ACGT]', '', 'g'))::INT AS acgt_count,
        {ratio("100 * (seq_length - acgt_count)", "greatest(seq_length, 1)", 3)} AS ambiguous_pct,
        {GC_PERCENT} AS gc_pct
    FROM {table}
    """


_READABLE_RECORDS = f"SELECT * FROM ({parsed('fasta_records')}) WHERE readable"

RECORD_METRICS = f"""
SELECT record_id, accession, accver, header, seq_length, acgt_count, ambiguous_pct, gc_pct
FROM ({_READABLE_RECORDS})
"""

DEDUPLICATED_METADATA_WITH_COUNTS = f"""
WITH filled AS (
    SELECT {", ".join(f"coalesce({name}, '') AS {name}" for name in METADATA_FIELDS)}
    FROM metadata_rows
),
chosen AS (
    SELECT split_part(accver_s, '.', 1) AS accession, count(*) AS rows_seen,
        max_by(filled, (length(serotype_s), length(segment_s), filled)) AS best
    FROM filled WHERE accession <> '' GROUP BY accession
)
SELECT accession, {", ".join(f"nullif(best.{name}, '') AS {name}" for name in METADATA_FIELDS)},
    rows_seen
FROM chosen
"""

DEDUPLICATED_METADATA = (
    f"SELECT * EXCLUDE (rows_seen) FROM ({DEDUPLICATED_METADATA_WITH_COUNTS})"
)

_DATE_AND_COUNTRY_COLUMNS = f"""
    try_cast(regexp_extract(collectiondate_s, '[0-9]{{4}}') AS INT) AS collection_year,
    CASE WHEN regexp_replace(collectiondate_s, '[0-9]', '9', 'g') LIKE '9999-99-99%' THEN 'day'
        WHEN regexp_replace(collectiondate_s, '[0-9]', '9', 'g') = '9999-99' THEN 'month'
        WHEN regexp_replace(collectiondate_s, '[0-9]', '9', 'g') = '9999' THEN 'year'
        ELSE 'none' END AS date_precision,
    try_cast(regexp_extract(createdate_dt, '[0-9]{{4}}') AS INT) AS release_year,
    nullif({trim_whitespace("split_part(countryfull_s, ':', 1)")}, '') AS country
"""

DATES_AND_COUNTRIES = f"SELECT accver_s, {_DATE_AND_COUNTRY_COLUMNS} FROM metadata_rows"

_LABELLED = rf"""
WITH clues AS (
    SELECT *,
        upper({trim_whitespace("segment_s")}) AS field,
        CASE WHEN regexp_full_match(field, '(SEGMENT |RNA )?[1-8]') THEN right(field, 1)::INT
            WHEN field IN ('M', 'MA', 'M1', 'M2', 'MP') THEN 7
            WHEN field IN ('NS', 'NS1', 'NS2') THEN 8
            ELSE list_position(['PB2', 'PB1', 'PA', 'HA', 'NP', 'NA'], field) END AS by_field,
        try_cast(regexp_extract(header, '{_LEFT_WORD_BOUNDARY}segment{WHITESPACE_PATTERN}+([1-8]){_RIGHT_WORD_BOUNDARY}', 1) AS INT)
            AS by_phrase,
        regexp_replace(header, '{WHITESPACE_PATTERN}+', ' ', 'g') AS spaced,
        upper(regexp_extract(serotype_s, '{_LEFT_WORD_BOUNDARY}(H\d\d?N\d\d?){_RIGHT_WORD_BOUNDARY}', 1)) AS in_field,
        upper(regexp_extract(header, '{_LEFT_WORD_BOUNDARY}(H\d\d?N\d\d?){_RIGHT_WORD_BOUNDARY}', 1)) AS in_header
    FROM ({_READABLE_RECORDS}) LEFT JOIN ({DEDUPLICATED_METADATA}) USING (accession)
),
genes AS (SELECT *, {_MATCHED_SEGMENTS} AS named FROM clues)
SELECT *,
    coalesce(by_field, by_phrase, if(len(named) = 1, named[1], NULL)) AS segment,
    CASE WHEN by_field IS NOT NULL THEN 'metadata' WHEN by_phrase IS NOT NULL THEN 'header_segment'
        WHEN len(named) = 1 THEN 'header_gene' ELSE 'unknown' END AS segment_source,
    coalesce(nullif(in_field, ''), nullif(in_header, '')) AS written,
    regexp_extract(written, 'H(\d+)', 1)::INT AS h_number,
    regexp_extract(written, 'N(\d+)', 1)::INT AS n_number,
    'H' || h_number || 'N' || n_number AS subtype,
    CASE WHEN in_field <> '' THEN 'metadata' WHEN in_header <> '' THEN 'header'
        ELSE 'unknown' END AS subtype_source
FROM genes
"""

RESOLVED_SEGMENTS = (
    f"SELECT record_id, accession, segment, segment_source FROM ({_LABELLED})"
)

RESOLVED_SUBTYPES = f"""
SELECT record_id, accession, subtype, h_number, n_number, subtype_source FROM ({_LABELLED})
"""

LABEL_SOURCES = f"""
WITH labelled AS ({_LABELLED}),
sources AS (
    SELECT 'segment' AS kind, segment_source AS source FROM labelled
    UNION ALL SELECT 'subtype', subtype_source FROM labelled
)
SELECT kind, source, count(*) AS records,
    {ratio("100 * count(*)", "SELECT count(*) FROM labelled", 2)} AS pct
FROM sources GROUP BY kind, source
"""

YEARLY_LABEL_RECOVERY = f"""
WITH dated AS (
    SELECT segment, subtype, {_DATE_AND_COUNTRY_COLUMNS},
        if(segment_source = 'metadata', segment, NULL) AS given_segment,
        if(subtype_source = 'metadata', subtype, NULL) AS given_subtype
    FROM ({_LABELLED})
)
SELECT release_year, count(*) AS records,
    {ratio("100 * count(given_segment)", "count(*)", 1)} AS segment_metadata_pct,
    {ratio("100 * count(segment)", "count(*)", 1)} AS segment_resolved_pct,
    {ratio("100 * count(given_subtype)", "count(*)", 1)} AS subtype_metadata_pct,
    {ratio("100 * count(subtype)", "count(*)", 1)} AS subtype_resolved_pct
FROM dated GROUP BY release_year
"""

TITLE_STRAINS = rf"""
SELECT accession, {STRAIN} AS strain,
    nullif(regexp_extract(title, '(?i)(A/[^()]{{3,90}}?){WHITESPACE_PATTERN}*(\(H\d+N\d+\))?\)?[,\s\v]', 1), '')
        AS title_strain,
    title_strain = strain AS agrees
FROM curated_sequences
"""

QUALITY_GATE_RESULTS = f"""
SELECT record_id, accession, seq_length,
    CASE WHEN NOT readable THEN 'unreadable' WHEN seq_length < 500 THEN 'min_length'
        WHEN seq_length > 2600 THEN 'max_length' WHEN ambiguous_pct > 5 THEN 'ambiguity'
        ELSE 'passed' END AS verdict
FROM ({parsed("fasta_records")})
"""

QUALITY_GATE_LOSSES = f"""
WITH judged AS (SELECT * FROM ({QUALITY_GATE_RESULTS}) WHERE verdict <> 'unreadable'),
fates AS (
    SELECT if(verdict = 'passed' AND row_number() OVER (PARTITION BY verdict, accession) > 1,
        'duplicate_accession', verdict) AS rule
    FROM judged
),
rules(step, rule) AS (
    VALUES (1, 'min_length'), (2, 'max_length'), (3, 'ambiguity'), (4, 'duplicate_accession'),
        (5, 'duplicate_sequence')
),
losses AS (
    SELECT step, rule, count(fates.rule) AS dropped, (SELECT count(*) FROM judged) AS entering
    FROM rules LEFT JOIN fates USING (rule) GROUP BY step, rule
)
SELECT step, rule, dropped, (entering - sum(dropped) OVER (ORDER BY step))::BIGINT AS remaining,
    coalesce({ratio("100 * dropped", "entering", 3)}, 0) AS dropped_pct
FROM losses
"""

CLEAN_SEQUENCES = f"""
SELECT accession, header, seq, seq_length, ambiguous_pct, gc_pct, segment, segment_source, subtype,
    subtype_source, host_s AS host, region_s AS region, isolate_s AS isolate, {_DATE_AND_COUNTRY_COLUMNS}
FROM ({_LABELLED}) WHERE seq_length BETWEEN 500 AND 2600 AND ambiguous_pct <= 5
QUALIFY row_number() OVER (PARTITION BY accession ORDER BY (seq_length, header, seq) DESC) = 1
"""

_DUPLICATE_FLAG_COLUMNS = """
    sha256(seq) AS seq_hash, count(*) OVER (PARTITION BY seq) AS copies,
    accession = min(accession) OVER (PARTITION BY seq) AS is_representative
"""

CLEAN_TABLE = f"""
SELECT accession, header, seq_length, ambiguous_pct, gc_pct, {_DUPLICATE_FLAG_COLUMNS}, segment, segment_source,
    subtype, subtype_source, host, country, region, isolate, collection_year, date_precision,
    release_year
FROM ({CLEAN_SEQUENCES})
"""

MERGED_ARCHIVE = f"""
WITH offers AS (
    SELECT accession, seq, segment, subtype, country, false AS is_new FROM curated_sequences
    UNION ALL SELECT accession, seq, segment, subtype, country, true FROM ({CLEAN_SEQUENCES})
),
merged AS (
    SELECT *, CASE WHEN NOT is_new THEN 'kept'
        WHEN count(*) OVER (PARTITION BY accession) = 2 THEN 'replaced'
        ELSE 'inserted' END AS action
    FROM offers
    QUALIFY row_number() OVER (PARTITION BY accession ORDER BY length(seq) DESC, is_new DESC) = 1
)
SELECT accession, action, length(seq)::INT AS seq_length, segment, subtype, country, {_DUPLICATE_FLAG_COLUMNS}
FROM merged
"""

DUPLICATE_FLAGS = f"""
SELECT accession, seq_hash, copies, min(accession) OVER (PARTITION BY seq_hash) AS representative,
    is_representative
FROM (SELECT accession, {_DUPLICATE_FLAG_COLUMNS} FROM curated_sequences)
"""

COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT unnest(['segment', 'subtype', 'host', 'country', 'collection_year']) AS column_name,
        unnest([segment::TEXT, subtype, host, country, collection_year::TEXT]) AS value
    FROM curated_sequences
),
counted AS (SELECT *, count(value) OVER (PARTITION BY column_name, value) AS n FROM cells)
SELECT column_name, count(value) AS filled,
    {ratio("100 * count(value)", "count(*)", 2)} AS filled_pct,
    count(DISTINCT value) AS distinct_values, first(value ORDER BY n DESC, value) AS top_value,
    max(n) AS top_count
FROM counted GROUP BY column_name
"""

LABEL_CONFLICTS = """
WITH given AS (
    SELECT accession, seq, 'segment' AS kind, segment::TEXT AS label FROM curated_sequences
    UNION ALL SELECT accession, seq, 'subtype', subtype FROM curated_sequences
), counted AS (
    SELECT *, count(label) OVER (PARTITION BY seq, kind, label) AS votes FROM given
)
SELECT min(accession) AS representative, kind,
    if(count(DISTINCT label) > 1, 'conflict', 'hidden') AS problem,
    count(*) AS copies, count(label) AS labelled, list_sort(list_distinct(list(label))) AS labels,
    first(label ORDER BY accession) AS representative_label,
    first(label ORDER BY votes DESC, label) AS majority_label, max(votes) AS majority_count
FROM counted GROUP BY seq, kind
HAVING problem = 'conflict' OR labelled > 0 AND representative_label IS NULL
"""
