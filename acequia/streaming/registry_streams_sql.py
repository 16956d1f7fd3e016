"""DuckDB SQL equivalents of the output tables of the provider streaming jobs."""

from acequia.plans.facts_sql import LATEST_PROVIDERS, SERVICE_REPORTS

CURRENT_PROVIDERS = """
SELECT * EXCLUDE (load_date), min(load_date) OVER own AS first_load, max(load_date) OVER own AS last_load,
    count(*) OVER own AS versions
FROM dim_prestador_stage WHERE provider_id <> ''
WINDOW own AS (PARTITION BY provider_id) QUALIFY load_date = last_load
"""

CURRENT_SERVICE_STATUS = f"""
SELECT provider_id, servicio, departamento, municipio, fecha, estado, count(*) OVER own AS reports
FROM ({SERVICE_REPORTS}) report JOIN ({LATEST_PROVIDERS}) USING (provider_id)
WINDOW own AS (PARTITION BY provider_id, servicio)
QUALIFY row_number() OVER (own ORDER BY fecha DESC, report.load_date, estado NULLS LAST) = 1
"""
