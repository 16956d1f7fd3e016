"""DuckDB SQL equivalents of the quality gate and quality warnings."""

from acequia.functions.dialect_sql import union_for_each
from acequia.plans.providers_sql import CONSOLIDATED_PROVIDERS, PROVIDER_KEY
from acequia.plans.samples_sql import (
    CLEAN_SAMPLES,
    IS_IN_COUNTRY,
    SAMPLE_KEY,
    PARSED_SAMPLES,
)


def _duplicate_keys_query(table: str, keys: str) -> str:
    return f"(SELECT 1 FROM {table} GROUP BY {keys} HAVING count(*) > 1)"


# The FROM clause whose rows each metric counts; p is the providers CTE and s is the samples CTE.
_METRIC_SOURCES = {
    "rows_clean_staging": "p",
    "rows_clean_calidad": "s",
    "nulls_clean_staging": "p WHERE provider_id || nombre || departamento || municipio || servicio IS NULL",
    "nulls_clean_calidad": "s WHERE departamento || municipio || fecha_muestra || parametro IS NULL",
    "dups_clean_staging": _duplicate_keys_query("p", PROVIDER_KEY),
    "dups_calidad_punto": _duplicate_keys_query("s", SAMPLE_KEY),
    "colisiones_calidad_muni_dia": _duplicate_keys_query(
        "s", "departamento, municipio, parametro, fecha_muestra"
    ),
    "fechas_fuera_rango": "s WHERE fecha_muestra NOT BETWEEN '2000-01-01' AND '2024-02-15'",
    "latlon_despareados": "s WHERE list_count([latitud, longitud]) = 1",
    "coords_fuera_col": f"s WHERE NOT ({IS_IN_COUNTRY})",
    "ph_fuera_0_14": "s WHERE parametro = 'PH' AND valor NOT BETWEEN 0 AND 14",
    "cloro_fuera_0_5": "s WHERE starts_with(parametro, 'CLORO') AND valor NOT BETWEEN 0 AND 5",
}


def _gate_report_query(providers_query: str, samples_query: str) -> str:
    count_queries = [
        f"SELECT '{metric}' AS metric, count(*) AS value FROM {source}"
        for metric, source in _METRIC_SOURCES.items()
    ]
    return f"""
        WITH p AS MATERIALIZED ({providers_query}), s AS MATERIALIZED ({samples_query})
        SELECT metric, value, metric <> 'colisiones_calidad_muni_dia' AS blocking,
            if(starts_with(metric, 'rows'), value > 0, value = 0 OR NOT blocking) AS passed
        FROM ({" UNION ALL ".join(count_queries)})
        WHERE starts_with(metric, 'rows') OR (EXISTS (FROM p) AND EXISTS (FROM s))"""


CLEAN_GATE_REPORT = _gate_report_query(CONSOLIDATED_PROVIDERS, CLEAN_SAMPLES)

UNCLEANED_GATE_REPORT = _gate_report_query(
    """SELECT nit AS provider_id, nombre, servicio, departamento_prestacion AS departamento,
        municipio_prestacion AS municipio FROM stg_old""",
    PARSED_SAMPLES,
)

_EXPECTATIONS = union_for_each(
    """SELECT '@' AS table_name,
        unnest(['has_rows', 'departamento_not_null', 'municipio_not_null']) AS expectation, count(*) AS row_count,
        unnest([NULL, count(*) - count(departamento), count(*) - count(municipio)]) AS unexpected_count
    FROM @""",
    ("stg_new", "dim_prestador_stage", "fact_calidad_stage", "stored_prestadores"),
)

EXPECTATION_OUTCOMES = f"""
SELECT *, bool_and(success) OVER (PARTITION BY table_name) AS suite_success
FROM (SELECT *, coalesce(unexpected_count = 0, row_count > 0) AS success FROM ({_EXPECTATIONS}))
"""

_UNKNOWN_COUNTS = union_for_each(
    "SELECT '@' AS columna, count(*) AS total_rows, count(*) FILTER (@ = 'DESCONOCIDO') AS unknown_rows FROM p",
    ("servicio", "departamento", "municipio"),
)

UNKNOWN_SHARES = f"""
WITH p AS ({CONSOLIDATED_PROVIDERS})
SELECT *, unknown_rows / greatest(total_rows, 1) AS share, share > 0.05 AS warning FROM ({_UNKNOWN_COUNTS})
"""

CONTACT_FORMATS = rf"""
WITH verdicts AS (
    SELECT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z][A-Za-z]+') AS email,
        regexp_full_match(regexp_replace(telefono, '[ ()-]', '', 'g'), '\+?[0-9]{{7,15}}') AS telefono
    FROM ({CONSOLIDATED_PROVIDERS})
)
""" + union_for_each(
    """SELECT '@' AS columna, count(*) - count(@) AS missing, count(*) FILTER (@) AS well_formed,
        count(*) FILTER (NOT @) AS doubtful, doubtful > 0 AS warning FROM verdicts""",
    ("email", "telefono"),
)
