"""Compute individual sections of the data profiling reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.functions.numbers import loose_number, share
from acequia.operators.aggregates import build_aggregate_report
from acequia.operators.cleaning import union_sources
from acequia.operators.outliers import summarize_outliers
from acequia.operators.profiling import summarize_columns
from acequia.plans.profiles import (
    STAGED_TABLES,
    read_source_columns,
    read_sample_distribution,
)
from acequia.plans.reports import SCORECARD_COLUMNS, TableProfile
from acequia.sources.tables import read_tables


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each staged column."""
    reports = {}
    for table, df in read_tables(spark, data_dir, *STAGED_TABLES).items():
        null_counts = {
            name: F.count_if(F.isnull(name)) for name in df.drop("seq").columns
        }
        report_rows = [
            {"columna": name, "nulos": n, "porcentaje": share(n, F.count("*"), 100)}
            for name, n in null_counts.items()
        ]
        reports[table] = build_aggregate_report(df, report_rows)
    return union_sources(reports, "table_name")


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and the most frequent value for each registry column, plus summary statistics if it is numeric."""
    profile = TableProfile(
        read_source_columns(spark, data_dir, "stg_old"), loose_number
    )
    numeric_stats_df = profile.statistics.select(
        "columna", "mean", "std", "minimum", "q1", "median", "q3", "maximum"
    )
    counts_df = summarize_columns(profile.counts, profile.table.columns)
    return counts_df.select(
        "columna", "non_null", "unicos", "top_value", "top_count"
    ).join(numeric_stats_df, "columna", "left")


def column_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry column's type, null count and distinct count, by descending null percentage."""
    summary_df = TableProfile(read_source_columns(spark, data_dir, "stg_old")).summary
    return summary_df.select(*SCORECARD_COLUMNS, "validez_simple").orderBy(
        F.desc("pct_nulos"), "columna"
    )


def infer_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw sample column's numeric parse ratio and whether it meets the conversion threshold."""
    return TableProfile(
        read_source_columns(spark, data_dir, "stg_new"), loose_number
    ).likeness


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR bounds and outlier count for each numeric column of the raw samples."""
    summary_df = summarize_outliers(
        read_sample_distribution(spark, data_dir), ["columna"]
    )
    return summary_df.select(
        "columna", "n", "umbral_bajo", "umbral_alto", "outliers_iqr"
    )


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values more than three standard deviations from the mean in each numeric column of the raw samples."""
    summary_df = summarize_outliers(
        read_sample_distribution(spark, data_dir), ["columna"]
    )
    return summary_df.select("columna", "n", "mean", "population_std", "outliers_z")
