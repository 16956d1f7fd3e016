"""DuckDB SQL equivalents of the dashboard tables."""

from acequia.functions.dialect_sql import fold
from acequia.plans.dimensions_sql import (
    PROVIDER_COUNT_AGGREGATES,
    PROVIDER_COUNTS,
    QUALITY_SCORECARD,
)
from acequia.plans.providers_sql import CONSOLIDATED_PROVIDERS
from acequia.plans.samples_sql import CLEAN_SAMPLES

PROVIDERS_BY_SERVICE = f"""
SELECT departamento, municipio, unnest(['ACUEDUCTO', 'ALCANTARILLADO', 'ASEO']) AS servicio,
    unnest([acueducto_total, alcantarillado_total, aseo_total]) AS providers
FROM ({PROVIDER_COUNTS})
"""

OPERATING_SHARES = f"""
SELECT departamento, municipio, total_prestadores, 100 * operativos_total / total_prestadores AS pct_operativos,
    100 * suspendidos_total / total_prestadores AS pct_suspendidos
FROM ({PROVIDER_COUNTS})
"""

_NORMALIZED_PROVIDERS = f"""
SELECT * REPLACE ({fold("departamento")} AS departamento, {fold("municipio")} AS municipio)
FROM ({CONSOLIDATED_PROVIDERS})
"""

STALE_COVERAGE = f"""
SELECT departamento, municipio, max(fecha_muestra) AS fecha_ult_muestra,
    (DATE '2024-02-15' - fecha_ult_muestra)::INT AS age_days,
    if(age_days IS NULL, 'never_sampled', 'stale') AS reason
FROM (({CLEAN_SAMPLES}) UNION ALL BY NAME ({_NORMALIZED_PROVIDERS}))
WHERE 'DESCONOCIDO' NOT IN (departamento, municipio)
GROUP BY departamento, municipio HAVING age_days IS NULL OR age_days > 365
"""

MUNICIPALITY_SCORECARD = f"""
SELECT departamento, municipio, ifnull(total_prestadores, 0) AS total_prestadores,
    ifnull(acueducto_total, 0) AS acueducto_total, ifnull(suspendidos_total, 0) AS suspendidos_total,
    ifnull(puntos_monitoreo, 0) AS puntos_monitoreo, ifnull(mediciones, 0) AS mediciones, fecha_ult_muestra,
    ifnull(estado_ph, 'SIN_DATO') AS estado_ph, ifnull(estado_cloro, 'SIN_DATO') AS estado_cloro
FROM (SELECT departamento, municipio, {PROVIDER_COUNT_AGGREGATES} FROM ({_NORMALIZED_PROVIDERS}) GROUP BY ALL)
FULL JOIN ({QUALITY_SCORECARD}) USING (departamento, municipio)
"""

PROVIDER_ROLLUP = f"""
SELECT CASE grouping(p.departamento, p.municipio) WHEN 0 THEN 'municipality' WHEN 1 THEN 'department'
        ELSE 'country' END AS level,
    ifnull(p.departamento, '') AS departamento, ifnull(p.municipio, '') AS municipio, {PROVIDER_COUNT_AGGREGATES}
FROM ({CONSOLIDATED_PROVIDERS}) p GROUP BY ROLLUP (p.departamento, p.municipio)
"""

MONTHLY_TREND = f"""
WITH months AS (
    SELECT departamento, parametro, date_trunc('month', fecha_muestra)::DATE AS month_start, count(*) AS readings,
        count(DISTINCT municipio) AS municipalities, quantile_disc(valor, 0.5) AS valor_mediana
    FROM ({CLEAN_SAMPLES}) WHERE valor IS NOT NULL GROUP BY ALL
)
SELECT this.*, earlier.valor_mediana AS previous_mediana, this.valor_mediana - earlier.valor_mediana AS difference
FROM months this LEFT JOIN months earlier ON earlier.departamento = this.departamento
    AND earlier.parametro = this.parametro AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
"""
