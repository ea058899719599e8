"""DuckDB reference queries for the closed-form results of `seqlake.queries.learning`."""

from seqlake.queries.features_sql import build_tfidf_ctes
from seqlake.queries.shared_sql import LABELLED_SEQUENCES, STRAIN, bucket, ratio

_SPLIT_ASSIGNMENTS = f"""
SELECT *, {STRAIN} AS strain, {bucket("strain")} AS bucket,
    if(bucket < 20, 'test', 'train') AS side
FROM ({LABELLED_SEQUENCES})
"""

STRAIN_SPLIT = f"SELECT accession, strain, bucket, side FROM ({_SPLIT_ASSIGNMENTS})"

SPLIT_LEAKS = f"""
WITH scoped AS (
    SELECT 'all' AS scope, accession, isolate, seq FROM curated_sequences WHERE segment IS NOT NULL
    UNION ALL SELECT 'representatives', accession, isolate, seq FROM ({LABELLED_SEQUENCES})
),
keyed AS (
    SELECT scope, seq, {STRAIN} AS strain, unnest(['by_strain', 'by_accession']) AS scheme,
        unnest([{STRAIN}, accession]) AS split_key
    FROM scoped
),
sided AS (SELECT *, {bucket("split_key")} < 20 AS is_test FROM keyed)
SELECT scope, scheme, count(*) FILTER (NOT is_test) AS train_rows,
    count(*) FILTER (is_test) AS test_rows,
    count(DISTINCT (strain, is_test)) - count(DISTINCT strain) AS shared_strains,
    count(DISTINCT (seq, is_test)) - count(DISTINCT seq) AS shared_sequences
FROM sided GROUP BY scope, scheme
"""

SUBTYPE_CLASSES = f"""
WITH named AS (
    SELECT subtype, count(*) AS sequences,
        if(row_number() OVER (ORDER BY count(*) DESC, subtype) <= 20, subtype, 'OTHER')
            AS class_name
    FROM ({LABELLED_SEQUENCES}) WHERE subtype IS NOT NULL GROUP BY subtype
),
sized AS (
    SELECT *, sum(sequences) OVER (PARTITION BY class_name)::BIGINT AS class_sequences FROM named
)
SELECT *, {ratio("100 * class_sequences", "sum(sequences) OVER ()", 2)} AS class_pct,
    dense_rank() OVER (ORDER BY class_sequences DESC, class_name)::INT - 1 AS class_index
FROM sized
"""

NAIVE_BAYES_SEGMENTS = f"""
{build_tfidf_ctes(_SPLIT_ASSIGNMENTS, "side = 'train'")},
learnt AS (
    SELECT segment AS class, kmer, sum(weight) AS mass FROM weights JOIN sequences USING (accession)
    WHERE is_fitted GROUP BY ALL
),
classes AS (
    SELECT segment AS class, ln(count(*) + 1) AS prior FROM sequences WHERE is_fitted GROUP BY ALL
),
totals AS (
    SELECT class, prior, coalesce(sum(mass), 0) + (SELECT count(*) FROM vocabulary) AS total
    FROM classes LEFT JOIN learnt USING (class) GROUP BY class, prior
),
evidence AS (
    SELECT accession, segment, class,
        prior + coalesce(sum(weight * ln((coalesce(mass, 0) + 1) / total)), 0) AS score
    FROM (SELECT accession, segment, totals.* FROM sequences, totals WHERE NOT is_fitted)
    LEFT JOIN weights USING (accession) LEFT JOIN learnt USING (class, kmer)
    WHERE segment IN (SELECT class FROM classes) GROUP BY accession, segment, class, prior
),
odds AS (SELECT *, exp(score - max(score) OVER (PARTITION BY accession)) AS odds FROM evidence)
SELECT accession, segment, min_by(class, (-score, class)) AS predicted,
    1 / sum(odds.odds) AS confidence
FROM odds GROUP BY accession, segment
"""
