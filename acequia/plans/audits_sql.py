"""DuckDB reference SQL for the cleaning audits."""

from acequia.functions.dialect_sql import number, trimmed
from acequia.plans import samples_sql as samples

REJECTED_SAMPLES = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN departamento IS NULL THEN 'missing_department' WHEN municipio IS NULL THEN 'missing_municipality'
        WHEN parametro IS NULL THEN 'missing_parameter' WHEN fecha_muestra IS NULL THEN 'bad_date'
        WHEN departamento NOT IN (FROM cat_departamentos) THEN 'unknown_department'
        WHEN fecha_muestra NOT BETWEEN '2000-01-01' AND '2024-02-15' THEN 'date_out_of_range' END AS fault
    FROM ({samples.PARSED_SAMPLES})
)
SELECT seq, coalesce(fault, 'duplicate') AS reason,
    min(seq) FILTER (fault IS NULL) OVER (PARTITION BY {samples.SAMPLE_KEY}) AS kept_seq
FROM judged QUALIFY seq IS DISTINCT FROM kept_seq
"""

DUPLICATE_SAMPLE_KEYS = f"""
SELECT min(seq) AS kept_seq, {samples.SAMPLE_KEY}, count(*) AS row_count,
    count(DISTINCT valor) AS distinct_values,
    coalesce(min(seq) < min(seq) FILTER (valor IS NOT NULL), false) AS value_lost
FROM ({samples.PLAUSIBLE_SAMPLES}) GROUP BY ALL HAVING row_count > 1
"""

GRAIN_COLLISIONS = f"""
SELECT departamento, municipio, parametro, fecha_muestra,
    count(*) AS row_count, min(valor) AS min_valor, max(valor) AS max_valor
FROM ({samples.CLEAN_SAMPLES}) GROUP BY ALL HAVING row_count > 1
"""

IMPUTATION_SUMMARY = f"""
SELECT parametro, departamento, count(*) AS row_count, count(valor) AS measured,
    count(nearby) - count(valor) AS filled_by_department, count(filled) - count(nearby) AS filled_by_parameter,
    count(*) - count(filled) AS still_null, count(*) FILTER (implausible) AS implausible,
    count(usual) FILTER (unidad IS NULL) AS units_filled, max(filled) FILTER (valor IS NULL) AS fill_value
FROM ({samples.IMPUTATION_STEPS}) GROUP BY ALL
"""

RANGE_VIOLATIONS = f"""
SELECT departamento, municipio, {samples.RULE_NAME} AS rule_name, count(valor) AS readings,
    count(*) FILTER ({samples.IS_IMPLAUSIBLE}) AS violations,
    max(fecha_muestra) FILTER ({samples.IS_IMPLAUSIBLE}) AS last_violation
FROM ({samples.VALID_SAMPLES}) GROUP BY ALL HAVING violations > 0
"""

UNIT_RANKING = """
SELECT *, row_count / sum(row_count) OVER (PARTITION BY parametro) AS share,
    row_number() OVER (PARTITION BY parametro ORDER BY row_count DESC, unidad)::INT AS ranking
FROM (
    SELECT parametro, unidad, count(*) AS row_count FROM fact_calidad_stage
    WHERE parametro IS NOT NULL AND unidad <> '' GROUP BY ALL
)
"""

MISPARSED_RESULTS = f"""
WITH tokens AS (
    SELECT seq, resultado,
        regexp_extract(resultado, '-?([0-9]+([.,][0-9]+)+|[0-9]+[.]?|[.,][0-9]+)([eE][+-]?[0-9]+)?') AS token,
        if(regexp_matches(token, ',[^.]*$'), replace(replace(token, '.', ''), ',', '.'), replace(token, ',', ''))
            AS dotted
    FROM stg_new
)
SELECT seq, parametro, resultado, valor AS read_as, {number("dotted")} AS meant, {samples.IS_IMPLAUSIBLE} AS caught
FROM tokens JOIN ({samples.PARSED_SAMPLES}) USING (seq)
WHERE read_as <> meant
"""

REPAIRED_COORDINATES = f"""
WITH lost AS (
    SELECT seq, {number(trimmed("replace(latitud, ',', '.')"))} AS a,
        {number(trimmed("replace(longitud, ',', '.')"))} AS b
    FROM stg_new ANTI JOIN (FROM ({samples.PARSED_SAMPLES}) WHERE {samples.IS_IN_COUNTRY}) USING (seq)
)
FROM (
    SELECT seq, 'decimal_comma' AS repair, a AS latitud, b AS longitud FROM lost
    UNION ALL SELECT seq, 'swapped', b, a FROM lost UNION ALL SELECT seq, 'unsigned', a, -b FROM lost
)
WHERE {samples.IS_IN_COUNTRY}
"""
