"""DuckDB SQL equivalents of the matching jobs that can be expressed in SQL."""

from acequia.functions.dialect_sql import normalize_text_sql
from acequia.plans.providers_sql import REGISTRATIONS

_RAW_PLACES = f"""
SELECT true AS is_sample, departamento AS raw_departamento, municipio AS raw_municipio FROM stg_new
UNION ALL SELECT false, departamento_prestacion, municipio_prestacion FROM ({REGISTRATIONS})
"""

# DuckDB computes edit distance in bytes. The catalog is ASCII, so other characters can map to a one-byte placeholder.
OFF_CATALOG_SPELLINGS = f"""
WITH unknown AS (
    SELECT {normalize_text_sql("raw_departamento")} AS spelling,
        count(*) FILTER (is_sample) AS sample_count, count(*) FILTER (NOT is_sample) AS registry_count
    FROM ({_RAW_PLACES}) WHERE spelling IS NOT NULL AND spelling NOT IN (FROM cat_departamentos) GROUP BY ALL
),
distances AS (
    SELECT spelling, departamento AS suggestion,
        levenshtein(regexp_replace(spelling, '[^ -~]', '~', 'g'), departamento)::INT AS edits
    FROM unknown, cat_departamentos
)
SELECT * FROM unknown LEFT JOIN (
    SELECT DISTINCT ON (spelling) * FROM distances WHERE edits <= 3 ORDER BY edits, suggestion
) USING (spelling)
"""

SPELLING_VARIANTS = f"""
SELECT *, count(*) OVER place AS variants,
    row_number() OVER (place ORDER BY row_count DESC, raw_departamento, raw_municipio) = 1 AS preferred
FROM (
    SELECT raw_departamento, raw_municipio, {normalize_text_sql("raw_departamento")} AS departamento,
        {normalize_text_sql("raw_municipio")} AS municipio, count(*) AS row_count
    FROM ({_RAW_PLACES}) GROUP BY ALL
)
WHERE departamento || municipio IS NOT NULL WINDOW place AS (PARTITION BY departamento, municipio)
"""

REGISTRY_RECONCILIATION = f"""
SELECT nombre, departamento, municipio, servicio,
    count(*) FILTER (source_rank = 0) AS csv_rows, count(*) FILTER (source_rank = 1) AS api_rows,
    CASE 0 WHEN api_rows THEN 'csv_only' WHEN csv_rows THEN 'api_only' ELSE 'both' END AS presence,
    arg_min_null(estado, seq) FILTER (source_rank = 0) AS csv_estado,
    arg_min_null(estado, seq) FILTER (source_rank = 1) AS api_estado,
    coalesce(csv_estado <> api_estado, false) AS estado_differs
FROM (
    SELECT source_rank, seq, {normalize_text_sql("nombre")} AS nombre, {normalize_text_sql("departamento_prestacion")} AS departamento,
        {normalize_text_sql("municipio_prestacion")} AS municipio, {normalize_text_sql("servicio")} AS servicio,
        {normalize_text_sql("estado")} AS estado
    FROM ({REGISTRATIONS})
)
WHERE nombre || departamento || municipio || servicio IS NOT NULL
GROUP BY nombre, departamento, municipio, servicio
"""
