"""DuckDB SQL equivalents of the profile report results."""

from acequia.functions.dialect_sql import number
from acequia.plans.profiles_sql import (
    unpivot_query,
    converted_outliers_query,
    lenient_numbers_query,
)


def scorecard_query(table: str) -> str:
    """Return a query for the column scorecard of a staged table."""
    return f"""
        SELECT columna,
            CASE count(cell) WHEN 0 THEN 'string'
                WHEN count(try_cast(bare AS BIGINT)) FILTER (bare SIMILAR TO '[+-]?[0-9]+') THEN 'bigint'
                WHEN count({number("bare")}) THEN 'double' ELSE 'string' END AS tipo,
            count(*) AS n, n - count(cell) AS nulos, round_even(10000 * nulos / n, 0) / 100 AS pct_nulos,
            count(DISTINCT cell) AS unicos, tipo <> 'string' AS es_numerica
        FROM (SELECT *, trim(cell, ' ') AS bare FROM ({unpivot_query(table)})) GROUP BY columna"""


def column_stats_query(table: str) -> str:
    """Return a query for the counts and most frequent value of each column in a staged table."""
    return f"""
        WITH counts AS (SELECT columna, cell, count(*) AS n FROM ({unpivot_query(table)}) GROUP BY ALL)
        SELECT columna, sum(if(cell IS NULL, 0, n))::BIGINT AS non_null, sum(if(cell IS NULL, n, 0))::BIGINT AS nulos,
            100 * nulos / sum(n) AS porcentaje, count(cell) AS unicos,
            first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
            max(n) FILTER (cell IS NOT NULL) AS top_count
        FROM counts GROUP BY columna"""


SAMPLE_SCORECARD = scorecard_query("stg_new")

REGISTRY_OUTLIERS = f"""
SELECT columna, ratio_parseable, ratio_parseable >= 0.7 AS converted,
    umbral_bajo, umbral_alto, outliers_iqr, outliers_z
FROM (SELECT DISTINCT columna, ratio_parseable FROM ({lenient_numbers_query("stg_old")}) WHERE cell IS NOT NULL)
LEFT JOIN ({converted_outliers_query("stg_old")}) USING (columna)
"""

API_COLUMN_STATS = column_stats_query("stg_api")
