"""DuckDB SQL equivalents of the load steps."""

from acequia.plans.facts_sql import LATEST_PROVIDERS, SERVICE_REPORTS

PROVIDERS_WITH_EARLIER_CONTACTS = f"""
WITH earlier AS (
    SELECT DISTINCT ON (provider_id) provider_id, direccion, telefono, email FROM dim_prestador_stage
    WHERE load_date < (SELECT max(load_date) FROM ({LATEST_PROVIDERS})) ORDER BY load_date DESC
)
SELECT latest.* REPLACE (earlier.direccion AS direccion, earlier.telefono AS telefono, earlier.email AS email)
FROM ({LATEST_PROVIDERS}) latest LEFT JOIN earlier USING (provider_id)
"""

FIRST_REPORTS = f"""
SELECT DISTINCT ON (provider_id, servicio, fecha) * FROM ({SERVICE_REPORTS}) ORDER BY load_date, estado NULLS FIRST
"""

FACT_MODEL_PLACES = """
FROM (
    SELECT departamento, municipio FROM dim_prestador_stage
    UNION SELECT departamento, municipio FROM fact_calidad_stage
)
WHERE COLUMNS(*) IS NOT NULL
"""

PLACES_TO_BACKFILL = f"({FACT_MODEL_PLACES}) EXCEPT SELECT departamento, municipio FROM stored_prestadores"
