"""DuckDB SQL equivalent of the stage output row counts in `seqlake.queries.archive`."""

from seqlake.queries import cleaning_sql, features_sql, learning_sql, mart_sql
from seqlake.queries.shared_sql import LABELLED_SEQUENCES, UNIQUE_SEQUENCES

STAGE_OUTPUT_COUNTS = f"""
WITH curated_sequences AS MATERIALIZED ({cleaning_sql.CLEAN_SEQUENCES})
SELECT 'records' AS item, count(*) AS n FROM ({cleaning_sql.RECORD_METRICS})
UNION ALL SELECT 'clean', count(*) FROM curated_sequences
UNION ALL SELECT 'representatives', count(DISTINCT seq) FROM curated_sequences
UNION ALL SELECT 'features', count(*) FROM ({LABELLED_SEQUENCES})
UNION ALL SELECT 'vocabulary', count(*) FROM ({features_sql.VOCABULARY})
UNION ALL SELECT 'train', count(*) FROM ({learning_sql.STRAIN_SPLIT}) WHERE side = 'train'
UNION ALL SELECT 'test', count(*) FROM ({learning_sql.STRAIN_SPLIT}) WHERE side = 'test'
UNION ALL SELECT 'imputed', count(*) FROM ({UNIQUE_SEQUENCES}) WHERE segment IS NULL
UNION ALL SELECT 'fact', count(*) FROM ({mart_sql.SEQUENCE_FACTS})
UNION ALL SELECT 'dim_subtype', count(*) FROM ({mart_sql.SUBTYPE_DIMENSION})
UNION ALL SELECT 'dim_country', count(*) FROM ({mart_sql.COUNTRY_DIMENSION})
"""
