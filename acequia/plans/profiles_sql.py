"""DuckDB SQL equivalents of the exact data profiles."""

from acequia.functions.dialect_sql import (
    PLAIN_DECIMAL_PATTERN,
    union_for_each,
    loose_number,
    number,
    trimmed,
)
from acequia.operators.outliers_sql import outlier_summary_query

_STAGED_TABLES = ("stg_old", "stg_api", "stg_new")
_DESCRIPTIVE_COLUMN_FILTER = """NOT regexp_matches(columna, 'departamento|municipio|direccion|email|telefono')
    AND columna NOT IN ('servicio', 'tipo_inscripcion', 'representante_legal')"""


def unpivot_query(*tables: str) -> str:
    """Return a query that unpivots the tables into ``table_name``, ``columna`` and ``cell`` rows."""
    return union_for_each(
        "SELECT '@' AS table_name, columna, cell FROM @ UNPIVOT INCLUDE NULLS (cell FOR columna IN (* EXCLUDE seq))",
        tables,
    )


def _category_counts_query(*tables: str) -> str:
    return f"""
        SELECT *, row_number() OVER (own ORDER BY row_count DESC, category)::INT AS ranking,
            count(*) OVER own AS categories, row_count / sum(row_count) OVER own AS p
        FROM (
            SELECT table_name, columna, ifnull(cell, 'NULO') AS category, count(*) AS row_count
            FROM ({unpivot_query(*tables)}) GROUP BY ALL
        )
        WINDOW own AS (PARTITION BY table_name, columna)"""


def _entropy_query(table: str) -> str:
    return f"SELECT columna, categories, -sum(p * log2(p)) AS entropy FROM ({_category_counts_query(table)}) GROUP BY ALL"


def lenient_numbers_query(*tables: str) -> str:
    """Return a query that parses each cell as a number ``x``, with the column's parseable ratio and table row count."""
    return f"""
        SELECT *, count(x) OVER own / nullif(count(cell) OVER own, 0) AS ratio_parseable,
            count(*) OVER own AS table_rows
        FROM (SELECT *, {loose_number("cell")} AS x FROM ({unpivot_query(*tables)}))
        WINDOW own AS (PARTITION BY table_name, columna)"""


def converted_outliers_query(*tables: str) -> str:
    """Return a query for the outlier summary of each mostly numeric column."""
    numeric_values_sql = f"FROM ({lenient_numbers_query(*tables)}) WHERE ratio_parseable >= 0.7 AND x IS NOT NULL"
    return outlier_summary_query(numeric_values_sql, "table_name, columna, table_rows")


REGISTRY_NUMERIC_VALUES = f"""
SELECT seq, {loose_number("suscriptores")} AS suscriptores, {loose_number("cobertura")} AS cobertura,
    {loose_number("tarifa")} AS tarifa
FROM stg_old
"""

TABLE_SHAPES = union_for_each(
    """WITH content AS (SELECT COLUMNS(lambda name: name <> 'seq') FROM @)
    SELECT '@' AS table_name, (SELECT count(*) FROM content) AS row_count, count(*)::INT AS column_count,
        count_if(data_type = 'VARCHAR')::INT AS string_columns,
        count_if(data_type = 'DOUBLE')::INT AS double_columns, count_if(data_type = 'DATE')::INT AS date_columns,
        (SELECT count(*) - count(DISTINCT content) FROM content) AS duplicate_rows
    FROM information_schema.columns WHERE table_name = '@' AND column_name <> 'seq'""",
    (*_STAGED_TABLES, "fact_servicio_stage", "fact_calidad_stage"),
)

DUPLICATE_SAMPLES = """
SELECT seq, min(seq) OVER same AS first_seq, count(*) OVER same AS copies
FROM (SELECT seq, [*COLUMNS(* EXCLUDE seq)] AS content FROM stg_new)
WINDOW same AS (PARTITION BY content) QUALIFY seq > first_seq
"""

NULL_PATTERNS = """
SELECT missing_columns, missing_count, count(*) AS row_count, count(*) / (SELECT count(*) FROM stg_old) AS share
FROM (
    SELECT ifnull(string_agg(columna, ',' ORDER BY columna) FILTER (cell IS NULL), '') AS missing_columns,
        count_if(cell IS NULL)::INT AS missing_count
    FROM stg_old UNPIVOT INCLUDE NULLS (cell FOR columna IN (* EXCLUDE seq)) GROUP BY seq
)
GROUP BY missing_columns, missing_count
"""

TOP_VALUES = f"SELECT columna, ranking, category, row_count FROM ({_category_counts_query('stg_api')}) WHERE ranking <= 20"

BAR_CHART_DATA = f"""
SELECT columna, least(c.ranking, 10) AS ranking,
    if(categories > 10 AND c.ranking >= 10, 'OTROS', category) AS category, sum(row_count)::BIGINT AS row_count
FROM ({_category_counts_query("stg_new")}) c GROUP BY ALL
"""

COLUMN_ENTROPIES = _entropy_query("stg_new")

INFORMATIVE_COLUMNS = f"""
SELECT row_number() OVER (ORDER BY tier, if(tier = 1, -entropy, 0), categories, columna)::INT AS ranking,
    columna, tier, categories, entropy
FROM (SELECT *, if(categories <= 15, 1, 2) AS tier FROM ({_entropy_query("stg_old")}))
WHERE categories >= 2 AND {_DESCRIPTIVE_COLUMN_FILTER} QUALIFY ranking <= 4
"""

CATEGORICAL_SUMMARY = f"""
SELECT table_name, columna, count(*) - count(cell) AS n_nulos, count(DISTINCT cell) AS n_unique
FROM ({unpivot_query(*_STAGED_TABLES)}) WHERE {_DESCRIPTIVE_COLUMN_FILTER} GROUP BY ALL
"""

CATEGORY_SHARES = f"""
SELECT table_name, columna, category, row_count, 100 * p AS percentage
FROM ({_category_counts_query(*_STAGED_TABLES)}) WHERE categories <= 6
"""

_NUMERIC_COLUMNS = (
    "SELECT unnest(['resultado', 'latitud', 'longitud', 'elevacion']) AS columna"
)

SAMPLE_NUMERIC_VALUES = f"""
SELECT columna, {number(trimmed("cell"), PLAIN_DECIMAL_PATTERN)} AS x
FROM ({unpivot_query("stg_new")}) WHERE columna IN ({_NUMERIC_COLUMNS}) AND x IS NOT NULL
"""

NUMERIC_SUMMARY = f"""
SELECT columna, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM ({_NUMERIC_COLUMNS}) LEFT JOIN ({SAMPLE_NUMERIC_VALUES}) USING (columna) GROUP BY ALL
"""

HISTOGRAMS = f"""
WITH numbers AS ({SAMPLE_NUMERIC_VALUES}),
spans AS (
    SELECT columna, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi
    FROM numbers GROUP BY columna
),
placed AS (
    SELECT columna, least(30, 1 + floor(30 * (x - lo) / (hi - lo)))::INT AS bin, x FROM numbers NATURAL JOIN spans
)
SELECT columna, bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_low, lo + bin * (hi - lo) / 30 AS bin_high,
    count(x) AS row_count
FROM (SELECT *, unnest(range(1, 31))::INT AS bin FROM spans) LEFT JOIN placed USING (columna, bin) GROUP BY ALL
"""

BOX_PLOTS = f"""
SELECT columna, whisker_low, q1, median, q3, whisker_high, outliers_iqr AS outliers
FROM ({outlier_summary_query(SAMPLE_NUMERIC_VALUES, "columna")}) WHERE outliers > 0
"""

TOP_OUTLIER_COLUMNS = f"""
SELECT row_number() OVER (ORDER BY outliers_iqr DESC, table_name, columna)::INT AS ranking, table_name, columna,
    outliers_iqr AS outliers, outliers_iqr / table_rows AS ratio
FROM ({converted_outliers_query("stg_old", "stg_new")}) WHERE ratio >= 0.01 QUALIFY ranking <= 4
"""

CORRELATION_MATRIX = f"""
WITH long AS (FROM ({REGISTRY_NUMERIC_VALUES}) UNPIVOT INCLUDE NULLS (x FOR columna IN (* EXCLUDE seq)))
SELECT a.columna AS column_a, b.columna AS column_b, count(a.x + b.x) AS n,
    nullif(corr(a.x, b.x), 'nan'::DOUBLE) AS correlation
FROM long a JOIN long b USING (seq) GROUP BY ALL
"""
