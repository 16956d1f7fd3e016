"""DuckDB SQL equivalents of the summary steps."""

from acequia.functions.dialect_sql import group_mode_sql
from acequia.plans.dimensions_sql import PROVIDER_COUNT_AGGREGATES
from acequia.plans.facts_sql import READINGS, SERVICE_REPORTS
from acequia.plans.samples_sql import PARSED_SAMPLES

DISTINCT_REPORTS = f"SELECT DISTINCT * EXCLUDE load_date FROM ({SERVICE_REPORTS})"

PROVIDERS_PER_LOAD = f"SELECT load_date, {PROVIDER_COUNT_AGGREGATES} FROM ({SERVICE_REPORTS}) GROUP BY ALL"

STATUS_RANKING = f"""
SELECT provider_id, estado, count(*) AS row_count, count(*) / sum(count(*)) OVER own AS share,
    row_number() OVER (own ORDER BY count(*) DESC, estado)::INT AS ranking
FROM ({SERVICE_REPORTS}) WHERE estado <> '' GROUP BY provider_id, estado WINDOW own AS (PARTITION BY provider_id)
"""

MODAL_UNITS = f"""
SELECT * RENAME (usual AS mode) FROM ({group_mode_sql(f"({READINGS})", "departamento, municipio, parametro", "unidad")})
"""

MEDIAN_READINGS = f"""
SELECT departamento, municipio, parametro, count(*) AS n, quantile_disc(valor, 0.5) AS median
FROM ({READINGS}) WHERE valor IS NOT NULL GROUP BY ALL
"""

STAGED_SAMPLE_ACTIVITY = f"""
SELECT departamento, municipio, max(fecha_muestra) AS fecha_ult_muestra,
    count(DISTINCT [nombre_punto]) AS puntos_monitoreo, count(*) AS mediciones,
    count(DISTINCT parametro) AS parametros_distintos
FROM ({PARSED_SAMPLES}) GROUP BY ALL
"""

_SEVERITIES = f"""
SELECT *, if(contains(parametro, 'PH'), if(valor NOT BETWEEN 0 AND 14, 3, 2), 1) AS ph,
    if(contains(parametro, 'CLORO'), if(valor NOT BETWEEN 0 AND 5, 3, 2), 1) AS cloro
FROM ({READINGS})
"""

STATUS_PER_LOAD = f"""
SELECT departamento, municipio, load_date, ['SIN_DATO', 'OK', 'ALERTA'][max(ph)] AS estado_ph,
    ['SIN_DATO', 'OK', 'ALERTA'][max(cloro)] AS estado_cloro
FROM ({_SEVERITIES}) GROUP BY departamento, municipio, load_date
"""

SERVED_MUNICIPALITIES_WITH_ALERTS = f"""
SELECT departamento, municipio FROM dim_prestador_stage
INTERSECT SELECT departamento, municipio FROM ({_SEVERITIES}) WHERE 3 IN (ph, cloro)
"""

PROVIDERS_AND_READINGS = f"""
SELECT departamento, municipio, providers, count(fecha) AS readings, max(fecha) AS fecha
FROM (SELECT departamento, municipio, count(DISTINCT provider_id) AS providers FROM dim_prestador_stage GROUP BY ALL)
LEFT JOIN ({READINGS}) USING (departamento, municipio) GROUP BY ALL
"""

IMPUTED_UNITS = f"""
SELECT * EXCLUDE usual REPLACE (coalesce(nullif(unidad, ''), usual) AS unidad)
FROM ({READINGS}) LEFT JOIN ({group_mode_sql(f"({READINGS})", "parametro", "unidad")}) USING (parametro)
"""

IMPUTED_STATUSES = f"""
SELECT provider_id, servicio, coalesce(nullif(coalesce(r.estado, usual), ''), 'OTRO') AS estado, fecha, load_date,
    CASE WHEN r.estado <> '' THEN 'given' WHEN r.estado IS NULL AND usual <> '' THEN 'mode' ELSE 'default' END AS origin
FROM ({SERVICE_REPORTS}) r
LEFT JOIN ({group_mode_sql(f"({SERVICE_REPORTS})", "provider_id, servicio", "estado")}) USING (provider_id, servicio)
"""


def _impute_median_sql(readings_sql: str, partition_keys: str) -> str:
    median_expr = f"quantile_disc(valor, 0.5) OVER (PARTITION BY {partition_keys})"
    return f"SELECT * REPLACE (coalesce(valor, {median_expr}) AS valor) FROM ({readings_sql})"


IMPUTED_BY_DEPARTMENT = _impute_median_sql(READINGS, "parametro, departamento")

IMPUTED_BY_DEPARTMENT_THEN_PARAMETER = _impute_median_sql(
    IMPUTED_BY_DEPARTMENT, "parametro"
)
