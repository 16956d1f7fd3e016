"""DuckDB SQL equivalents of the output tables of the water quality streaming jobs."""

from acequia.functions.dialect_sql import group_mode_sql
from acequia.plans.dimensions_sql import STATUS_AGGREGATES
from acequia.plans.facts_sql import READINGS
from acequia.plans.samples_sql import DEDUPLICATED_SAMPLES

CURRENT_SAMPLES = f"SELECT * EXCLUDE (implausible) FROM ({DEDUPLICATED_SAMPLES})"

CURRENT_SCORECARD = f"""
SELECT departamento, municipio, max(fecha) AS fecha_ult_muestra, {STATUS_AGGREGATES},
    count(*) AS mediciones, count(DISTINCT parametro) AS parametros_distintos
FROM ({READINGS}) GROUP BY departamento, municipio
"""

_DAILY_QUALITY_KEY = "departamento, municipio, fecha, parametro"

CURRENT_DAILY_QUALITY = f"""
SELECT {_DAILY_QUALITY_KEY}, count(*) AS readings, quantile_disc(valor, 0.5) FILTER (isfinite(valor)) AS valor_mediana,
    any_value(usual) AS unidad_moda
FROM fact_calidad_stage LEFT JOIN ({group_mode_sql("fact_calidad_stage", _DAILY_QUALITY_KEY, "unidad")}) USING ({_DAILY_QUALITY_KEY})
WHERE departamento || municipio || parametro IS NOT NULL AND fecha BETWEEN '2000-01-01' AND '2024-02-15'
GROUP BY ALL
"""

LOAD_VALIDATION_RESULTS = """
SELECT load_date, count(*) AS row_count,
    count(*) FILTER (departamento || municipio || parametro || fecha IS NULL) AS null_keys,
    count(*) FILTER (fecha < '2000-01-01' OR fecha > load_date) AS fechas_fuera_rango,
    count(*) FILTER (load_date - fecha > 31) AS late_rows,
    count(*) FILTER (parametro = 'PH' AND x NOT BETWEEN 0 AND 14) AS ph_fuera_0_14,
    count(*) FILTER (starts_with(parametro, 'CLORO') AND x NOT BETWEEN 0 AND 5) AS cloro_fuera_0_5,
    null_keys + fechas_fuera_rango + ph_fuera_0_14 + cloro_fuera_0_5 = 0 AS passed
FROM (SELECT *, if(isnan(valor), NULL, valor) AS x FROM fact_calidad_stage) GROUP BY load_date
"""
