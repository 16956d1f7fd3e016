"""DuckDB SQL equivalents of the check steps."""

from acequia.plans.quality_sql import UNCLEANED_GATE_REPORT


def _metrics_query(pattern: str) -> str:
    return f"FROM ({UNCLEANED_GATE_REPORT}) WHERE metric LIKE '{pattern}'"


TABLE_SIZES = _metrics_query("rows%")
NULL_KEYS = _metrics_query("nulls%")
DUPLICATE_KEYS = _metrics_query("dups%")
SAME_DAY_COLLISIONS = _metrics_query("colisiones%")
DATES_OUT_OF_RANGE = _metrics_query("fechas%")
UNPAIRED_COORDINATES = _metrics_query("latlon%")
COORDINATES_OUT_OF_BOUNDS = _metrics_query("coords%")
READINGS_OUT_OF_RANGE = _metrics_query("%fuera_0%")

ORPHAN_FACTS = """
SELECT *, true AS blocking, value = 0 AS passed FROM (
    SELECT 'reports_without_provider' AS metric, count(*) AS value
    FROM fact_servicio_stage ANTI JOIN dim_prestador_stage USING (provider_id) WHERE provider_id <> ''
    UNION ALL SELECT 'readings_without_provider', count(departamento || municipio)
    FROM fact_calidad_stage ANTI JOIN dim_prestador_stage USING (departamento, municipio)
)
"""
