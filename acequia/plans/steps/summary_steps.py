"""Aggregation and imputation steps over the staged batches of the fact model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.functions.text import any_of
from acequia.operators import aggregates, impute, quantiles
from acequia.plans import dimensions, facts, samples
from acequia.schemas import GEO_COLUMNS
from acequia.sources.tables import read_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.readings(read_table(spark, data_dir, "fact_calidad_stage"))


def _load_service_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.prepare_service_reports(
        read_table(spark, data_dir, "fact_servicio_stage")
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate service reports across loads."""
    return _load_service_reports(spark, data_dir).drop("load_date").distinct()


def count_distinct_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct providers per load: in total, by service and by status."""
    conditions = dimensions.get_provider_count_conditions()
    return aggregates.count_distinct_filtered(
        _load_service_reports(spark, data_dir), ["load_date"], "provider_id", conditions
    )


def rank_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each provider's reported statuses by descending frequency."""
    return aggregates.rank_by_frequency(
        _load_service_reports(spark, data_dir), ["provider_id"], "estado"
    )


def group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent unit per municipality and parameter."""
    return aggregates.group_mode(
        _load_readings(spark, data_dir), [*GEO_COLUMNS, "parametro"], "unidad"
    )


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median reading per municipality and parameter."""
    return quantiles.compute_group_median(
        _load_readings(spark, data_dir), [*GEO_COLUMNS, "parametro"], "valor"
    )


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monitoring activity per municipality before cleaning, for comparison with the cleaned scorecard."""
    return dimensions.build_quality_scorecard(
        samples.type_samples(spark, data_dir)
    ).drop(*rules.SCORECARD_RANGES)


def threshold_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pH and chlorine status per municipality and load."""
    keys = [*GEO_COLUMNS, "load_date"]
    alerts_df = (
        _load_readings(spark, data_dir)
        .groupBy(*keys, "parametro")
        .agg(*dimensions.range_alert_aggregates("parametro"))
    )
    return alerts_df.groupBy(*keys).agg(
        *dimensions.range_status_aggregates("parametro")
    )


def groups_with_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipalities that have staged providers and at least one out-of-range reading."""
    is_violation = any_of(
        rule.broken("parametro", "valor") for rule in rules.SCORECARD_RANGES.values()
    )
    violations_df = (
        _load_readings(spark, data_dir)
        .filter(is_violation)
        .select(*GEO_COLUMNS)
        .distinct()
    )
    return (
        read_table(spark, data_dir, "dim_prestador_stage")
        .select(*GEO_COLUMNS)
        .distinct()
        .join(violations_df, GEO_COLUMNS, "left_semi")
    )


def join_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider count, reading count and latest reading date per municipality with a staged provider."""
    providers_df = read_table(spark, data_dir, "dim_prestador_stage")
    provider_counts_df = aggregates.count_distinct_filtered(
        providers_df, GEO_COLUMNS, "provider_id", {"providers": F.lit(True)}
    )
    agg_exprs = F.count("*").alias("readings"), F.max("fecha").alias("fecha")
    reading_stats_df = (
        _load_readings(spark, data_dir).groupBy(*GEO_COLUMNS).agg(*agg_exprs)
    )
    return aggregates.join_summaries(
        provider_counts_df, [reading_stats_df], GEO_COLUMNS, {"readings": 0}
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged readings with missing units filled by the parameter's usual one."""
    return impute.impute_mode(_load_readings(spark, data_dir), "unidad", ["parametro"])


def impute_mode_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged reports with a missing status filled by what the provider usually reports for the service."""
    group_keys = ["provider_id", "servicio"]
    return impute.impute_mode_or_default(
        _load_service_reports(spark, data_dir), "estado", group_keys, rules.OTHER_STATUS
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged readings with missing values filled by the department's median, where it has one."""
    return impute.impute_median(
        _load_readings(spark, data_dir), "valor", [["parametro", "departamento"]]
    )


def impute_median_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged readings with missing values filled by the department's median, else the parameter's."""
    return impute.impute_median(
        _load_readings(spark, data_dir), "valor", samples.MEDIAN_IMPUTATION_LEVELS
    )
