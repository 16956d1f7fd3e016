"""Data profiling jobs for assessing the quality of the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.functions.numbers import loose_number, plain_number
from acequia.operators import profiling, sketches
from acequia.operators.cleaning import map_columns, union_sources
from acequia.operators.correlation import correlate_columns
from acequia.operators.dedupe import repeated_rows
from acequia.operators.outliers import compute_histogram, summarize_outliers
from acequia.operators.quantiles import describe_distribution
from acequia.runtime import create_literal_df, checkpoint_df
from acequia.sources.tables import read_table

STAGED_TABLES = ("stg_old", "stg_api", "stg_new")
SAMPLE_NUMERIC_COLUMNS = ["resultado", "latitud", "longitud", "elevacion"]
REGISTRY_NUMERIC_COLUMNS = ["suscriptores", "cobertura", "tarifa"]


def read_source_columns(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table without ``seq``, which records ingestion order and is not part of the source data."""
    return read_table(spark, data_dir, table_name).drop("seq")


def get_descriptive_columns(df: DataFrame) -> list[str]:
    """Return the descriptive text columns, excluding location and contact fields."""
    return profiling.get_text_columns(
        df, rules.CHART_EXCLUDED_SUBSTRINGS, rules.CHART_EXCLUDED_COLUMNS
    )


def _count_categories(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = profiling.get_text_columns(df) if columns is None else columns
    return profiling.value_counts(df, columns, profiling.MISSING_LABEL)


def _read_staged_tables(
    spark: SparkSession, data_dir: str, table_names: tuple = STAGED_TABLES
) -> dict[str, DataFrame]:
    return {name: read_source_columns(spark, data_dir, name) for name in table_names}


def read_sample_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each numeric column in the raw samples, using strict number parsing."""
    counts = profiling.value_counts(
        read_table(spark, data_dir, "stg_new"), SAMPLE_NUMERIC_COLUMNS
    )
    return profiling.compute_numeric_distribution(counts, plain_number)


def standardize_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the registry's subscriber, coverage and price columns as numbers."""
    registry_df = read_table(spark, data_dir, "stg_old").select(
        "seq", *REGISTRY_NUMERIC_COLUMNS
    )
    return map_columns(registry_df, REGISTRY_NUMERIC_COLUMNS, loose_number)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the API records: the first three rows and a reproducible random sample of five."""
    return profiling.preview_rows(read_table(spark, data_dir, "stg_api"), "seq")


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, column types and duplicate rows of each staging table."""
    tables = _read_staged_tables(
        spark, data_dir, (*STAGED_TABLES, "fact_servicio_stage", "fact_calidad_stage")
    )
    return union_sources(
        {name: profiling.shape(df) for name, df in tables.items()}, "table_name"
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw samples that are exact duplicates of an earlier row."""
    staged_df = read_table(spark, data_dir, "stg_new")
    return repeated_rows(staged_df, staged_df.drop("seq").columns, "seq").select(
        "seq", "first_seq", "copies"
    )


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each combination of registry columns is null."""
    return profiling.summarize_null_patterns(read_table(spark, data_dir, "stg_old"))


def top_values(spark: SparkSession, data_dir: str, *, limit: int = 20) -> DataFrame:
    """Return the most frequent values of each column in the API records."""
    return profiling.get_top_values(
        _count_categories(read_source_columns(spark, data_dir, "stg_api")), limit
    )


def top_values_other(
    spark: SparkSession, data_dir: str, *, max_bars: int = 10
) -> DataFrame:
    """Build bar chart data for each column in the raw samples, grouping rare values into one bar."""
    return profiling.build_bar_chart_data(
        _count_categories(read_source_columns(spark, data_dir, "stg_new")), max_bars
    )


def column_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each column in the raw samples."""
    staged_df = read_source_columns(spark, data_dir, "stg_new")
    return profiling.compute_entropy(
        _count_categories(staged_df, staged_df.columns), staged_df.columns
    )


def rank_categoricals(
    spark: SparkSession, data_dir: str, *, limit: int = 4
) -> DataFrame:
    """Select the most informative categorical registry columns to chart, based on entropy."""
    registry_df = read_source_columns(spark, data_dir, "stg_old")
    columns = get_descriptive_columns(registry_df)
    return profiling.rank_informative_columns(
        profiling.compute_entropy(_count_categories(registry_df, columns), columns),
        limit,
    )


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and distinct values in the descriptive columns of each staging table."""
    summaries = {}
    for name, df in _read_staged_tables(spark, data_dir).items():
        columns = get_descriptive_columns(df)
        summary = profiling.summarize_columns(
            profiling.value_counts(df, columns), columns
        )
        summaries[name] = summary.select("columna", "nulos", "unicos").toDF(
            "columna", "n_nulos", "n_unique"
        )
    return union_sources(summaries, "table_name")


def category_shares(
    spark: SparkSession, data_dir: str, *, max_categories: int = 6
) -> DataFrame:
    """Build pie chart data for the low-cardinality columns of the staging tables."""
    tables = _read_staged_tables(spark, data_dir).items()
    return union_sources(
        {
            name: profiling.compute_category_shares(
                _count_categories(df), max_categories
            )
            for name, df in tables
        },
        "table_name",
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric columns in the raw samples."""
    columns_df = create_literal_df(
        spark, [(name,) for name in SAMPLE_NUMERIC_COLUMNS], "columna string"
    )
    stats_df = describe_distribution(
        read_sample_distribution(spark, data_dir), ["columna"]
    ).drop("population_std")
    return columns_df.join(stats_df, "columna", "left").fillna({"n": 0})


def histogram(spark: SparkSession, data_dir: str, *, bins: int = 30) -> DataFrame:
    """Compute histograms for the numeric columns in the raw samples."""
    return compute_histogram(
        read_sample_distribution(spark, data_dir), ["columna"], bins
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the numeric columns in the raw samples that have outliers."""
    summary = summarize_outliers(
        read_sample_distribution(spark, data_dir), ["columna"]
    ).filter("outliers_iqr > 0")
    box_columns = ["whisker_low", "q1", "median", "q3", "whisker_high"]
    return summary.select(
        "columna", *box_columns, F.col("outliers_iqr").alias("outliers")
    )


def top_outlier_columns(
    spark: SparkSession, data_dir: str, *, limit: int = 4, min_ratio: float = 0.01
) -> DataFrame:
    """Rank both source files' inferred numeric columns by outlier count, excluding ratios below ``min_ratio``."""
    keys = ["table_name", "columna"]
    tables = _read_staged_tables(spark, data_dir, ("stg_old", "stg_new")).items()
    counts_by_table = {
        name: profiling.value_counts(df, profiling.get_text_columns(df))
        for name, df in tables
    }
    counts = checkpoint_df(union_sources(counts_by_table, "table_name"))
    summary = summarize_outliers(
        profiling.compute_converted_distribution(
            counts, profiling.detect_numeric_columns(counts)
        ),
        keys,
    )
    row_counts = counts.groupBy(*keys).agg(F.sum("row_count").alias("rows"))
    outlier_ratios = summary.join(row_counts, keys).select(
        *keys,
        F.col("outliers_iqr").alias("outliers"),
        (F.col("outliers_iqr") / F.col("rows")).alias("ratio"),
    )
    return profiling.get_top_rows(
        outlier_ratios.filter(F.col("ratio") >= min_ratio),
        [F.desc("outliers"), *keys],
        limit,
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the registry's subscriber, coverage and price columns."""
    return correlate_columns(
        standardize_numbers(spark, data_dir), REGISTRY_NUMERIC_COLUMNS
    )


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every staged column without shuffling the values."""
    tables = _read_staged_tables(spark, data_dir).items()
    return union_sources(
        {
            name: sketches.estimate_distinct_counts(df, df.columns)
            for name, df in tables
        },
        "table_name",
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, *, support: float = 0.01
) -> DataFrame:
    """Estimate the heavy hitters in each raw sample column to identify placeholder values and skewed keys."""
    staged_df = read_source_columns(spark, data_dir, "stg_new")
    return sketches.estimate_frequent_values(
        staged_df, staged_df.columns, profiling.MISSING_LABEL, support
    )
