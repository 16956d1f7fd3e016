"""DuckDB SQL equivalents of the exact parameter statistics."""

from acequia.operators.outliers_sql import outlier_summary_query

_FINITE_VALUES = "SELECT parametro, valor AS x FROM fact_calidad_stage WHERE parametro IS NOT NULL AND isfinite(valor)"

PARAMETER_OUTLIERS = f"""
SELECT parametro, n, umbral_bajo, umbral_alto, outliers_iqr, outliers_z
FROM ({outlier_summary_query(_FINITE_VALUES, "parametro")})
"""

PARAMETER_CORRELATIONS = """
WITH daily AS (
    SELECT departamento, municipio, fecha, parametro, quantile_disc(valor, 0.5) AS x
    FROM fact_calidad_stage WHERE isfinite(valor) GROUP BY ALL
)
SELECT a.parametro AS parametro_a, b.parametro AS parametro_b, count(*) AS n,
    if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM daily a JOIN daily b USING (departamento, municipio, fecha) WHERE a.parametro < b.parametro GROUP BY ALL
"""
