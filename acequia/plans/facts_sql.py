"""DuckDB SQL equivalents of the fact model. Surrogate ids are omitted because any increasing sequence is valid."""

LATEST_PROVIDERS = """
SELECT DISTINCT ON (provider_id) * FROM dim_prestador_stage WHERE provider_id <> '' ORDER BY load_date DESC
"""

SERVICE_REPORTS = """
SELECT * REPLACE (ifnull(servicio, 'acueducto') AS servicio, ifnull(fecha, load_date) AS fecha)
FROM fact_servicio_stage WHERE provider_id <> ''
"""

READINGS = """
SELECT * REPLACE (if(isnan(valor), NULL, valor) AS valor, ifnull(fecha, load_date) AS fecha)
FROM fact_calidad_stage WHERE departamento || municipio || parametro IS NOT NULL
"""

UNKNOWN_PROVIDERS = """
SELECT load_date, provider_id, count(*) AS orphan_rows,
    (SELECT min(load_date) FROM dim_prestador_stage p WHERE p.provider_id = r.provider_id) AS first_staged
FROM fact_servicio_stage r
WHERE provider_id <> '' AND NOT EXISTS (
    FROM dim_prestador_stage p WHERE p.provider_id = r.provider_id AND p.load_date <= r.load_date)
GROUP BY load_date, provider_id
"""

SERVICE_FACTS = f"""
SELECT DISTINCT ON (provider_id, servicio, fecha) *
FROM ({SERVICE_REPORTS}) ANTI JOIN ({UNKNOWN_PROVIDERS}) USING (load_date) ORDER BY load_date, estado
"""

QUALITY_FACTS = f"""
SELECT DISTINCT ON (departamento, municipio, parametro, fecha) *
FROM ({READINGS}) ORDER BY load_date, valor IS NULL, unidad IS NULL, valor, unidad
"""
