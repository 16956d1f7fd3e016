"""DuckDB SQL implementation of the outlier summary."""

from acequia.functions.dialect_sql import out_of_range_sql


def outlier_summary_query(values_query: str, keys: str) -> str:
    """Build a query for the quartiles, IQR fences, whiskers and outlier counts of column ``x`` per group."""
    is_iqr_outlier = out_of_range_sql("x", "umbral_bajo", "umbral_alto")
    return f"""
        WITH numbers AS MATERIALIZED ({values_query}),
        figures AS (
            SELECT {keys}, count(*) AS n, avg(x) AS mean, 3 * stddev_pop(x) AS spread,
                stddev_samp(x) AS std, min(x) AS minimum, max(x) AS maximum,
                quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
                q1 - 1.5 * (q3 - q1) AS umbral_bajo, q3 + 1.5 * (q3 - q1) AS umbral_alto
            FROM numbers GROUP BY {keys}
        )
        SELECT figures.*, count(*) FILTER ({is_iqr_outlier}) AS outliers_iqr,
            min(x) FILTER (NOT {is_iqr_outlier}) AS whisker_low, max(x) FILTER (NOT {is_iqr_outlier}) AS whisker_high,
            count(*) FILTER (spread > 0 AND {out_of_range_sql("x", "mean - spread", "mean + spread")}) AS outliers_z
        FROM numbers JOIN figures USING ({keys}) GROUP BY ALL"""
