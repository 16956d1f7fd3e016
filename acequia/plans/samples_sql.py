"""DuckDB SQL equivalents of the sample-cleaning jobs."""

from acequia.functions.dialect_sql import (
    normalize_text_sql,
    group_mode_sql,
    number,
    trimmed,
)

_SAMPLE_DATE_EXPR = r"""CASE
    WHEN regexp_full_match(trim(fecha, ' '), '\d{4} +[A-Za-z]{3} +\d\d +\d\d:\d\d:\d\d +[AaPp][Mm]')
        THEN try_strptime(left(regexp_replace(trim(fecha, ' '), ' +', ' ', 'g'), 11), '%Y %b %d')
    ELSE try_strptime(
        regexp_extract(trim(fecha, ' '), '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})([ T]|$)', 1),
        ['%Y-%m-%d', '%m/%d/%Y'])
END::DATE"""

PARSED_SAMPLES = f"""
SELECT seq, {normalize_text_sql("departamento")} AS departamento, {normalize_text_sql("municipio")} AS municipio,
    {_SAMPLE_DATE_EXPR} AS fecha_muestra, {normalize_text_sql("propiedad_observada")} AS parametro,
    {number("regexp_replace(resultado, '[^0-9.-]', '', 'g')")} AS valor,
    {trimmed("unidad_del_resultado")} AS unidad, {trimmed("nombre_del_punto_de_monitoreo")} AS nombre_punto,
    {number(trimmed("latitud"))} AS latitud, {number(trimmed("longitud"))} AS longitud
FROM stg_new
"""

VALID_SAMPLES = f"""
SELECT * FROM ({PARSED_SAMPLES}) SEMI JOIN cat_departamentos USING (departamento)
WHERE municipio IS NOT NULL AND parametro IS NOT NULL AND fecha_muestra BETWEEN '2000-01-01' AND '2024-02-15'
"""

RULE_NAME = """CASE WHEN parametro = 'PH' THEN 'ph' WHEN starts_with(parametro, 'CLORO') THEN 'cloro'
    WHEN parametro IN ('TURBIDEZ', 'CONDUCTIVIDAD', 'DUREZA', 'ALCALINIDAD') THEN 'non_negative' END"""
IS_IMPLAUSIBLE = f"""coalesce(CASE {RULE_NAME} WHEN 'ph' THEN valor NOT BETWEEN 0 AND 14
    WHEN 'cloro' THEN valor NOT BETWEEN 0 AND 5 WHEN 'non_negative' THEN valor < 0 END, false)"""
IS_IN_COUNTRY = "latitud BETWEEN -5 AND 15 AND longitud BETWEEN -82 AND -66"
SAMPLE_KEY = "departamento, municipio, parametro, fecha_muestra, nombre_punto"

PLAUSIBLE_SAMPLES = f"""
SELECT * REPLACE (
    if({IS_IMPLAUSIBLE}, NULL, valor) AS valor,
    if({IS_IN_COUNTRY}, latitud, NULL) AS latitud, if({IS_IN_COUNTRY}, longitud, NULL) AS longitud
), {IS_IMPLAUSIBLE} AS implausible
FROM ({VALID_SAMPLES})
"""

DEDUPLICATED_SAMPLES = f"SELECT * FROM ({PLAUSIBLE_SAMPLES}) QUALIFY seq = min(seq) OVER (PARTITION BY {SAMPLE_KEY})"

IMPUTATION_STEPS = f"""
WITH measured AS ({DEDUPLICATED_SAMPLES}),
units AS ({group_mode_sql("measured", "parametro", "unidad")}),
regional AS (
    SELECT *, coalesce(valor, quantile_disc(valor, 0.5) OVER (PARTITION BY parametro, departamento)) AS nearby
    FROM measured LEFT JOIN units USING (parametro)
)
SELECT *, coalesce(nearby, quantile_disc(nearby, 0.5) OVER (PARTITION BY parametro)) AS filled FROM regional
"""

CLEAN_SAMPLES = f"""
SELECT seq, departamento, municipio, fecha_muestra, parametro, filled AS valor,
    coalesce(unidad, usual) AS unidad, nombre_punto, latitud, longitud
FROM ({IMPUTATION_STEPS})
"""

_DAILY_KEY = "departamento, municipio, fecha_muestra, parametro"

DAILY_QUALITY = f"""
WITH clean AS ({CLEAN_SAMPLES})
SELECT {_DAILY_KEY}, quantile_disc(valor, 0.5) AS valor_mediana, any_value(usual) AS unidad_moda
FROM clean LEFT JOIN ({group_mode_sql("clean", _DAILY_KEY, "unidad")}) USING ({_DAILY_KEY})
GROUP BY ALL
"""
