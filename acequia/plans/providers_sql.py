"""DuckDB SQL equivalents of the provider jobs."""

from acequia.functions.dialect_sql import (
    fold,
    normalize_text_sql,
    group_mode_sql,
    trimmed,
)

REGISTRATIONS = "SELECT 0 AS source_rank, * FROM stg_old UNION ALL BY NAME SELECT 1 AS source_rank, * FROM stg_api"

COMBINED_REGISTRIES = f"""
SELECT * EXCLUDE (tipo_inscripcion, representante_legal, tipo, zona, suscriptores, cobertura, tarifa)
FROM ({REGISTRATIONS})
"""

STRICT_STANDARDIZED_ROWS = f"""
WITH spelled AS (
    SELECT source_rank, seq, nit, {fold("nombre")} AS n, {fold("departamento_prestacion")} AS d,
        {fold("municipio_prestacion")} AS m, {fold("servicio")} AS s, upper(servicio) AS service_text,
        upper({trimmed("estado")}) AS status_text, {normalize_text_sql("clasificacion")} AS clasificacion
    FROM ({REGISTRATIONS})
)
SELECT source_rank, seq, coalesce({trimmed("nit")}, md5(concat_ws('|', n, d, m, s))) AS provider_id,
    n AS nombre, d AS departamento, m AS municipio,
    CASE WHEN contains(service_text, 'ACUED') THEN 'ACUEDUCTO'
        WHEN contains(service_text, 'ALCANT') THEN 'ALCANTARILLADO'
        WHEN contains(service_text, 'ASEO') THEN 'ASEO' ELSE s END AS servicio,
    CASE WHEN status_text IN ('OPERATIVA', 'EN OPERACION', 'EN OPERACIÓN', 'ACTIVA') THEN 'OPERATIVA'
        WHEN starts_with(status_text, 'SUSPEN') THEN 'SUSPENDIDA' ELSE 'OTRO' END AS estado,
    clasificacion
FROM spelled WHERE n || d || m || s IS NOT NULL
"""

PROVIDER_KEY = "provider_id, servicio, departamento, municipio"

STRICT_PROVIDERS = f"""
WITH kept AS (
    SELECT DISTINCT ON ({PROVIDER_KEY}) *
    FROM ({STRICT_STANDARDIZED_ROWS}) SEMI JOIN cat_departamentos USING (departamento) ORDER BY source_rank, seq
)
SELECT provider_id, nombre, departamento, municipio, servicio, estado,
    coalesce(clasificacion, usual) AS clasificacion
FROM kept LEFT JOIN ({group_mode_sql("kept", "servicio", "clasificacion")}) USING (servicio)
WHERE '' NOT IN (nombre, departamento, municipio, servicio)
"""


def _coalesce_or_unknown(*columns: str) -> str:
    return f"coalesce({', '.join(map(trimmed, columns))}, 'DESCONOCIDO')"


LENIENT_STANDARDIZED_ROWS = f"""
SELECT coalesce(nullif(nit, ''), md5(concat_ws('|', nombre, departamento, municipio, servicio))) AS provider_id,
    * EXCLUDE (nit)
FROM (
    SELECT nit, {_coalesce_or_unknown("nombre")} AS nombre,
        upper({_coalesce_or_unknown("departamento_prestacion", "departamento_domicilio")}) AS departamento,
        upper({_coalesce_or_unknown("municipio_prestacion", "municipio_domicilio")}) AS municipio,
        upper({_coalesce_or_unknown("servicio")}) AS servicio, upper({trimmed("estado")}) AS estado,
        upper({trimmed("clasificacion")}) AS clasificacion, {trimmed("direccion")} AS direccion,
        {trimmed("telefono")} AS telefono, {trimmed("email")} AS email, source_rank, seq
    FROM ({REGISTRATIONS})
)
"""

CONSOLIDATED_PROVIDERS = f"""
SELECT DISTINCT ON ({PROVIDER_KEY}) * EXCLUDE (source_rank, seq) FROM ({LENIENT_STANDARDIZED_ROWS}) ORDER BY source_rank, seq
"""

IMPUTED_STATUS = f"""
WITH tidy AS (
    SELECT seq, upper(trim(servicio, ' ')) AS servicio,
        upper(trim(departamento_prestacion, ' ')) AS departamento, upper(trim(estado, ' ')) AS given
    FROM stg_old
)
SELECT seq, servicio, departamento, coalesce(nullif(coalesce(given, usual), ''), 'OTRO') AS estado,
    CASE WHEN given <> '' THEN 'given' WHEN given IS NULL AND usual IS NOT NULL THEN 'mode'
        ELSE 'default' END AS origin
FROM tidy LEFT JOIN ({group_mode_sql("tidy", "servicio, departamento", "given")}) USING (servicio, departamento)
"""
