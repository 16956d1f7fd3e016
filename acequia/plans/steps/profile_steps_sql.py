"""DuckDB SQL equivalents of the profiling steps."""

from acequia.operators.outliers_sql import outlier_summary_query
from acequia.plans.profiles_sql import (
    SAMPLE_NUMERIC_VALUES,
    unpivot_query,
    converted_outliers_query,
    lenient_numbers_query,
)
from acequia.plans.reports_sql import column_stats_query, scorecard_query

MISSING_VALUES = f"""
SELECT table_name, columna, count(*) - count(cell) AS nulos, 100 * nulos / count(*) AS porcentaje
FROM ({unpivot_query("stg_old", "stg_api", "stg_new")}) GROUP BY table_name, columna
"""

REGISTRY_SUMMARY = f"""
SELECT columna, non_null, unicos, top_value, top_count, mean, std, minimum, q1, median, q3, maximum
FROM ({column_stats_query("stg_old")}) LEFT JOIN ({converted_outliers_query("stg_old")}) USING (columna)
"""

REGISTRY_SCORECARD = f"""
FROM ({scorecard_query("stg_old")}) JOIN (
    SELECT columna, count(*) FILTER (isinf(try_cast(cell AS DOUBLE))) = 0 AS validez_simple
    FROM ({unpivot_query("stg_old")}) GROUP BY columna
) USING (columna)
"""

NUMBER_LIKE_COLUMNS = f"""
SELECT DISTINCT columna, ratio_parseable, ratio_parseable >= 0.7 AS converted
FROM ({lenient_numbers_query("stg_new")}) WHERE cell IS NOT NULL
"""

_OUTLIERS = outlier_summary_query(SAMPLE_NUMERIC_VALUES, "columna")

IQR_OUTLIERS = (
    f"SELECT columna, n, umbral_bajo, umbral_alto, outliers_iqr FROM ({_OUTLIERS})"
)

Z_SCORE_OUTLIERS = f"SELECT columna, n, mean, spread / 3 AS population_std, outliers_z FROM ({_OUTLIERS})"
