"""DuckDB SQL equivalents of the service status history plans."""

from acequia.plans.facts_sql import LATEST_PROVIDERS, SERVICE_REPORTS

STATUS_INTERVALS = f"""
WITH days AS (
    SELECT DISTINCT ON (provider_id, servicio, fecha) * FROM ({SERVICE_REPORTS})
    WHERE estado IS NOT NULL ORDER BY load_date, estado
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY provider_id, servicio ORDER BY fecha)
        - row_number() OVER (PARTITION BY provider_id, servicio, estado ORDER BY fecha) AS island
    FROM days
)
SELECT provider_id, servicio, min(fecha) AS valid_from,
    lead(min(fecha)) OVER (PARTITION BY provider_id, servicio ORDER BY min(fecha)) AS valid_to,
    max(fecha) AS last_report, estado, count(*) AS reports
FROM islands GROUP BY provider_id, servicio, estado, island
"""

STATUS_AT_SAMPLING = f"""
WITH sampled AS (
    SELECT departamento, municipio, fecha, count(*) AS readings FROM fact_calidad_stage
    WHERE departamento || municipio || fecha IS NOT NULL GROUP BY ALL
),
reports AS (
    SELECT DISTINCT ON (provider_id, fecha) provider_id, fecha, estado FROM fact_servicio_stage
    WHERE servicio = 'ACUEDUCTO' AND estado IS NOT NULL AND fecha IS NOT NULL ORDER BY load_date, estado
),
served AS (SELECT sampled.*, provider_id FROM sampled LEFT JOIN ({LATEST_PROVIDERS}) USING (departamento, municipio))
SELECT departamento, municipio, served.fecha, readings, count(estado) AS providers_known,
    count(*) FILTER (estado = 'OPERATIVA') AS operating, count(*) FILTER (estado = 'SUSPENDIDA') AS suspended
FROM served ASOF LEFT JOIN reports ON served.provider_id = reports.provider_id AND served.fecha >= reports.fecha
GROUP BY ALL
"""
