"""DuckDB reference queries for `seqlake.queries.scoring`."""

from seqlake.queries.shared_sql import ratio

_PREDICTIONS = """
WITH usable AS (
    SELECT * REPLACE (
        [e FOR e IN scores IF e.label IS NOT NULL AND NOT isnan(e.probability)] AS scores
    )
    FROM model_scores
),
sure AS (SELECT *, list_max([e.probability FOR e IN scores]) AS confidence FROM usable)
SELECT *, list_min([e.label FOR e IN scores IF e.probability = confidence]) AS predicted
FROM sure WHERE len(scores) > 0
"""

_LABELLED_PREDICTIONS = f"SELECT * FROM ({_PREDICTIONS}) WHERE actual IS NOT NULL"

_MEAN_CONFIDENCE = ratio(
    "sum((confidence * 1e12)::HUGEINT)", "count(*) * 1e12::HUGEINT", 4
)

MODEL_METRICS = f"""
WITH judged AS ({_LABELLED_PREDICTIONS}),
listed AS (SELECT task, algorithm, unnest(scores).label AS label FROM judged),
labels AS (SELECT task, algorithm, count(DISTINCT label)::INT AS classes FROM listed GROUP BY ALL),
chosen AS (SELECT task, algorithm, predicted AS actual, count(*) AS times FROM judged GROUP BY ALL),
per_class AS (
    SELECT task, algorithm, count(*) AS support,
        2 * count(*) FILTER (predicted = actual) / (count(*) + coalesce(times, 0)) AS f1
    FROM judged LEFT JOIN chosen USING (task, algorithm, actual)
    GROUP BY task, algorithm, actual, times
),
f1 AS (
    SELECT task, algorithm, avg(f1) AS f1_macro, sum(f1 * support) / sum(support) AS f1_weighted
    FROM per_class GROUP BY ALL
),
chances AS (
    SELECT *, coalesce(list_max([e.probability FOR e IN scores IF e.label = actual]), 0) AS p
    FROM judged
),
overall AS (
    SELECT task, algorithm, count(*) AS n, avg((predicted = actual)::INT) AS accuracy,
        avg(-ln(least(greatest(p, 1e-15), 1 - 1e-15))) AS log_loss
    FROM chances GROUP BY ALL
)
SELECT task, algorithm, n, classes, accuracy, 1 - accuracy AS hamming_loss, f1_macro, f1_weighted,
    log_loss, ln(classes) AS chance_log_loss
FROM overall JOIN labels USING (task, algorithm) JOIN f1 USING (task, algorithm)
"""

CONFUSION_COUNTS = f"""
WITH judged AS ({_LABELLED_PREDICTIONS}),
classes AS (
    SELECT task, algorithm, unnest(scores).label FROM judged
    UNION SELECT task, algorithm, actual FROM judged
)
SELECT task, algorithm, actual, predicted, count(accession) AS n
FROM classes AS a(task, algorithm, actual)
JOIN classes AS p(task, algorithm, predicted) USING (task, algorithm)
LEFT JOIN judged USING (task, algorithm, actual, predicted) GROUP BY ALL
"""

F1_BY_ALGORITHM = f"""
SELECT task,
    max(f1_macro) FILTER (algorithm = 'logistic_regression') AS logistic_regression,
    max(f1_macro) FILTER (algorithm = 'random_forest') AS random_forest,
    max(f1_macro) FILTER (algorithm = 'naive_bayes') AS naive_bayes,
    first(algorithm ORDER BY round(f1_macro, 9) DESC, algorithm) AS best_algorithm,
    first(f1_macro ORDER BY round(f1_macro, 9) DESC, algorithm) AS best_f1
FROM ({MODEL_METRICS})
WHERE algorithm IN ('logistic_regression', 'random_forest', 'naive_bayes') GROUP BY task
"""

HIGH_CONFIDENCE_ERRORS = f"""
SELECT algorithm, accession, actual, predicted, confidence, strain, segment, country, region,
    collection_year, host
FROM ({_LABELLED_PREDICTIONS}) LEFT JOIN lineage_members USING (accession)
WHERE task = 'subtype_internal' AND predicted <> actual AND confidence >= 0.8
"""

CANDIDATE_COUNTS = f"""
SELECT algorithm, actual, predicted, country, count(*) AS candidates,
    {_MEAN_CONFIDENCE} AS mean_confidence
FROM ({HIGH_CONFIDENCE_ERRORS}) GROUP BY ALL
"""

IMPUTATION_COUNTS = f"""
SELECT algorithm, predicted, count(*) AS records, count(*) FILTER (confidence >= 0.9) AS accepted,
    {_MEAN_CONFIDENCE} AS mean_confidence
FROM ({_PREDICTIONS}) WHERE task = 'segment' AND actual IS NULL GROUP BY ALL
"""
