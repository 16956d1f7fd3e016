"""DuckDB reference SQL for the published dimensions."""

from acequia.functions.dialect_sql import union_for_each
from acequia.plans.providers_sql import CONSOLIDATED_PROVIDERS
from acequia.plans.samples_sql import CLEAN_SAMPLES

GEOGRAPHY = f"""
SELECT departamento, municipio, bool_and(is_new) AS is_new
FROM (
    SELECT departamento, municipio, false AS is_new FROM stored_prestadores
    UNION ALL SELECT departamento, municipio, true FROM ({CONSOLIDATED_PROVIDERS})
    UNION ALL SELECT departamento, municipio, true FROM ({CLEAN_SAMPLES})
)
GROUP BY ALL
"""

DEDUPLICATED_PROVIDERS = f"""
SELECT departamento, municipio, provider_id, max(COLUMNS(* EXCLUDE (departamento, municipio, provider_id)))
FROM ({CONSOLIDATED_PROVIDERS}) GROUP BY ALL
"""

PROVIDER_DIRECTORY = f"""
WITH batch AS ({DEDUPLICATED_PROVIDERS})
SELECT batch.*, es_publica FROM batch LEFT JOIN stored_prestadores USING (departamento, municipio, provider_id)
UNION ALL BY NAME
SELECT * FROM stored_prestadores ANTI JOIN batch USING (departamento, municipio, provider_id)
"""

PROVIDER_COUNT_AGGREGATES = """count(DISTINCT provider_id) AS total_prestadores,
    count(DISTINCT if(contains(servicio, 'ACUED'), provider_id, NULL)) AS acueducto_total,
    count(DISTINCT if(contains(servicio, 'ALCANT'), provider_id, NULL)) AS alcantarillado_total,
    count(DISTINCT if(contains(servicio, 'ASEO'), provider_id, NULL)) AS aseo_total,
    count(DISTINCT if(contains(estado, 'OPER'), provider_id, NULL)) AS operativos_total,
    count(DISTINCT if(contains(estado, 'SUSP'), provider_id, NULL)) AS suspendidos_total"""

PROVIDER_COUNTS = f"SELECT departamento, municipio, {PROVIDER_COUNT_AGGREGATES} FROM ({CONSOLIDATED_PROVIDERS}) GROUP BY ALL"


def _status_expr(substring: str, upper_bound: int) -> str:
    severity = f"if(contains(upper(parametro), '{substring}'), if(valor NOT BETWEEN 0 AND {upper_bound}, 3, 2), 1)"
    return f"['SIN_DATO', 'OK', 'ALERTA'][max({severity})]"


STATUS_AGGREGATES = (
    f"{_status_expr('PH', 14)} AS estado_ph, {_status_expr('CLORO', 5)} AS estado_cloro"
)

QUALITY_SCORECARD = f"""
SELECT departamento, municipio, max(fecha_muestra) AS fecha_ult_muestra, {STATUS_AGGREGATES},
    count(DISTINCT nombre_punto) + bool_or(nombre_punto IS NULL)::INT AS puntos_monitoreo,
    count(*) AS mediciones, count(DISTINCT parametro) AS parametros_distintos
FROM ({CLEAN_SAMPLES}) GROUP BY departamento, municipio
"""

BACKFILL_SUMMARY = f"""
WITH mentions AS (
    SELECT 0 AS turn, departamento, municipio FROM stored_prestadores
    UNION ALL SELECT 1, departamento, municipio FROM ({PROVIDER_DIRECTORY})
    UNION ALL SELECT 2, departamento, municipio FROM ({PROVIDER_COUNTS})
    UNION ALL SELECT 3, departamento, municipio FROM ({QUALITY_SCORECARD})
),
places AS (SELECT departamento, municipio, min(turn) AS added FROM mentions GROUP BY ALL)
SELECT child_table,
    (SELECT count(*) FROM mentions WHERE turn = child.place) AS child_rows,
    (SELECT count(*) FROM mentions NATURAL JOIN places WHERE turn = child.place AND added > 0) AS orphans_before,
    (SELECT count(*) FROM places WHERE added = child.place) AS pairs_added,
    (SELECT count(*) FROM places WHERE added <= child.place) AS parent_rows,
    0::BIGINT AS orphans_after
FROM (VALUES (1, 'dim_prestadores'), (2, 'dim_prestacion_geo'), (3, 'dim_calidad_geo')) child(place, child_table)
"""

DIRECTORY_CHANGES = f"WITH batch AS ({DEDUPLICATED_PROVIDERS}) " + union_for_each(
    """SELECT '@' AS columna, count(*) FILTER (s.@ IS NOT DISTINCT FROM b.@) AS unchanged,
        count(b.@) FILTER (s.@ IS NULL) AS filled, count(*) FILTER (s.@ <> b.@) AS changed,
        count(s.@) FILTER (b.@ IS NULL) AS erased
    FROM stored_prestadores s JOIN batch b USING (departamento, municipio, provider_id)""",
    ("nombre", "servicio", "estado", "clasificacion", "direccion", "telefono", "email"),
)
