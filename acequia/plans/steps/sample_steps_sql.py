"""DuckDB SQL equivalents of the sample cleaning steps."""

from acequia.functions.dialect_sql import fold
from acequia.plans.samples_sql import (
    IS_IMPLAUSIBLE,
    IS_IN_COUNTRY,
    SAMPLE_KEY,
    PARSED_SAMPLES,
)

NON_BLANK_SAMPLES = """
FROM (SELECT seq, departamento, municipio, propiedad_observada, fecha FROM stg_new)
WHERE trim(COLUMNS(* EXCLUDE seq), ' ') <> ''
"""

NORMALIZED_NAMES = f"""
SELECT seq, {fold("departamento")} AS departamento, {fold("municipio")} AS municipio,
    {fold("propiedad_observada")} AS propiedad_observada
FROM stg_new
"""

PARSED_DATES = (
    f"SELECT seq, fecha, fecha_muestra FROM stg_new JOIN ({PARSED_SAMPLES}) USING (seq)"
)

PARSED_RESULTS = (
    f"SELECT seq, resultado, valor FROM stg_new JOIN ({PARSED_SAMPLES}) USING (seq)"
)

SAMPLES_IN_CATALOG = (
    f"FROM ({NORMALIZED_NAMES}) WHERE departamento IN (FROM cat_departamentos)"
)

SAMPLES_IN_DATE_RANGE = (
    f"FROM ({PARSED_DATES}) WHERE fecha_muestra BETWEEN '2000-01-01' AND '2024-02-15'"
)

BOUNDED_COORDINATES = f"""
SELECT seq, if(latitud BETWEEN -5 AND 15, latitud, NULL) AS latitud,
    if(longitud BETWEEN -82 AND -66, longitud, NULL) AS longitud
FROM ({PARSED_SAMPLES})
"""

PAIRED_COORDINATES = f"""
SELECT seq, if({IS_IN_COUNTRY}, latitud, NULL) AS latitud, if({IS_IN_COUNTRY}, longitud, NULL) AS longitud
FROM ({PARSED_SAMPLES})
"""

PLAUSIBLE_READINGS = f"""
SELECT seq, parametro, if({IS_IMPLAUSIBLE}, NULL, valor) AS valor, {IS_IMPLAUSIBLE} AS implausible FROM ({PARSED_SAMPLES})
"""

FIRST_SAMPLE_PER_KEY = (
    f"SELECT DISTINCT ON ({SAMPLE_KEY}) * FROM ({PARSED_SAMPLES}) ORDER BY seq"
)
