"""Run individual quality gate checks on the uncleaned staged data to measure how much cleaning has to fix."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.operators import checks
from acequia.operators.cleaning import union_all
from acequia.plans import facts, quality
from acequia.schemas import GEO_COLUMNS
from acequia.sources.tables import read_table


def _build_metrics_report(
    spark: SparkSession, data_dir: str, *metrics: str, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    reports = []
    for table_name, (df, table_checks) in quality.pair_tables_with_checks(
        *quality.read_uncleaned(spark, data_dir), as_of
    ).items():
        for check in (check for check in table_checks if check.metric in metrics):
            is_key_check = isinstance(check, checks.UniqueKeyCheck)
            reports.append(
                checks.check_keys(df, check)
                if is_key_check
                else checks.check_rows(table_name, df, [check])
            )
    return union_all(reports).filter(F.col("metric").isin(*metrics))


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the provider and sample tables are not empty."""
    registry_df, samples_df = quality.read_uncleaned(spark, data_dir)
    return checks.check_rows("clean_staging", registry_df).union(
        checks.check_rows("clean_calidad", samples_df)
    )


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count providers and samples with a null key column."""
    return _build_metrics_report(
        spark, data_dir, "nulls_clean_staging", "nulls_clean_calidad"
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate provider and sample keys."""
    return _build_metrics_report(
        spark, data_dir, "dups_clean_staging", "dups_calidad_punto"
    )


def check_grain_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count (municipality, day, parameter) groups with more than one row. This check is non-blocking."""
    return _build_metrics_report(spark, data_dir, "colisiones_calidad_muni_dia")


def check_date_range(
    spark: SparkSession, data_dir: str, *, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Count samples dated before 2000 or after ``as_of``."""
    return _build_metrics_report(spark, data_dir, "fechas_fuera_rango", as_of=as_of)


def check_paired_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples where exactly one of latitude and longitude is null."""
    return _build_metrics_report(spark, data_dir, "latlon_despareados")


def check_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples with coordinates outside the country's bounding box."""
    return _build_metrics_report(spark, data_dir, "coords_fuera_col")


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range pH and chlorine readings."""
    return _build_metrics_report(spark, data_dir, "ph_fuera_0_14", "cloro_fuera_0_5")


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged reports whose provider is never staged, and the readings of places without a provider."""
    providers_df = read_table(spark, data_dir, "dim_prestador_stage")
    reports_df = facts.prepare_service_reports(
        read_table(spark, data_dir, "fact_servicio_stage")
    )
    readings_df = read_table(spark, data_dir, "fact_calidad_stage")
    provider_check_df = checks.check_foreign_key(
        "reports_without_provider", reports_df, providers_df, ["provider_id"]
    )
    location_check_df = checks.check_foreign_key(
        "readings_without_provider",
        readings_df,
        providers_df.select(*GEO_COLUMNS).distinct(),
        GEO_COLUMNS,
    )
    return provider_check_df.union(location_check_df)
