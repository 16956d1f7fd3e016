"""DuckDB reference SQL for the fact model loaded from the clean layer, excluding surrogate keys."""

from acequia.plans.providers_sql import CONSOLIDATED_PROVIDERS
from acequia.plans.samples_sql import DAILY_QUALITY

MERGED_PROVIDERS = f"""
SELECT provider_id, max(nombre) AS nombre, NULL::VARCHAR AS tipo, max(clasificacion) AS clasificacion,
    max(departamento) AS departamento, last(municipio ORDER BY departamento, municipio) AS municipio,
    max(direccion) AS direccion, max(telefono) AS telefono, max(email) AS email, DATE '2024-02-15' AS load_date
FROM ({CONSOLIDATED_PROVIDERS}) GROUP BY provider_id
"""

STATUS_ON_RUN_DATE = f"""
SELECT provider_id, servicio, min(estado) AS estado, DATE '2024-02-15' AS fecha, fecha AS load_date
FROM ({CONSOLIDATED_PROVIDERS}) GROUP BY provider_id, servicio
"""

DAILY_MEDIAN_FACTS = f"""
SELECT departamento, municipio, parametro, valor_mediana AS valor, fecha_muestra AS fecha, unidad_moda AS unidad,
    DATE '2024-02-15' AS load_date
FROM ({DAILY_QUALITY})
"""
