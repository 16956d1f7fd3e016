"""DuckDB SQL equivalents of the provider steps."""

from acequia.functions.dialect_sql import fold, trimmed
from acequia.plans.providers_sql import (
    STRICT_STANDARDIZED_ROWS,
    CONSOLIDATED_PROVIDERS,
    PROVIDER_KEY,
    REGISTRATIONS,
    LENIENT_STANDARDIZED_ROWS,
)

COMPLETE_REGISTRATIONS = f"""
FROM (SELECT source_rank, seq, nombre, departamento_prestacion, municipio_prestacion, servicio FROM ({REGISTRATIONS}))
WHERE COLUMNS(*) IS NOT NULL
"""

TRIMMED_CONTACTS = f"""
SELECT seq, {trimmed("direccion")} AS direccion, {trimmed("telefono")} AS telefono, {trimmed("email")} AS email
FROM stg_old
"""

FILLED_IDENTITIES = f"SELECT source_rank, seq, nombre, departamento, municipio, servicio FROM ({LENIENT_STANDARDIZED_ROWS})"

STRICT_IDS = f"SELECT source_rank, seq, provider_id FROM ({STRICT_STANDARDIZED_ROWS})"

LENIENT_IDS = f"SELECT source_rank, seq, provider_id FROM ({LENIENT_STANDARDIZED_ROWS})"

SERVICE_SPELLINGS = f"""
SELECT *, CASE WHEN spelling ILIKE '%acued%' THEN 'ACUEDUCTO' WHEN spelling ILIKE '%alcant%' THEN 'ALCANTARILLADO'
    WHEN spelling ILIKE '%aseo%' THEN 'ASEO' ELSE {fold("spelling")} END AS servicio
FROM (SELECT servicio AS spelling, count(*) AS row_count FROM ({REGISTRATIONS}) GROUP BY ALL)
"""

STATUS_SPELLINGS = f"""
SELECT *, CASE WHEN spelling SIMILAR TO '(?i) *(operativa|en operaci[oó]n|activa) *' THEN 'OPERATIVA'
    WHEN trim(spelling, ' ') ILIKE 'suspen%' THEN 'SUSPENDIDA' ELSE 'OTRO' END AS estado
FROM (SELECT estado AS spelling, count(*) AS row_count FROM ({REGISTRATIONS}) GROUP BY ALL)
"""

STRICT_SURVIVING_ROWS = f"""
SELECT min(source_rank) AS source_rank, first(seq ORDER BY source_rank, seq) AS seq, {PROVIDER_KEY}, count(*) AS copies
FROM ({STRICT_STANDARDIZED_ROWS}) GROUP BY ALL
"""

LENIENT_SURVIVING_ROWS = f"""
SELECT min(source_rank) AS source_rank, first(seq ORDER BY source_rank, seq) AS seq, {PROVIDER_KEY},
    sum(source_rank)::BIGINT AS api_rows
FROM ({LENIENT_STANDARDIZED_ROWS}) GROUP BY ALL
"""

PROVIDER_PREVIEW = f"""
SELECT provider_id, nombre, departamento, municipio, clasificacion, servicio, estado FROM ({CONSOLIDATED_PROVIDERS})
"""
