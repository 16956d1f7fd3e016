"""Dashboard tables for service coverage, monitoring gaps and trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acequia import rules
from acequia.functions.numbers import share
from acequia.functions.text import all_of
from acequia.operators.aggregates import count_distinct_filtered, join_summaries
from acequia.operators.cleaning import prevent_filter_pushdown, union_all, union_sources
from acequia.operators.quantiles import compute_group_median
from acequia.plans import dimensions, providers, samples
from acequia.runtime import checkpoint_df
from acequia.schemas import GEO_COLUMNS


def kpi_providers_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count water, sewer and waste service providers per municipality."""
    counts = dimensions.build_provider_counts(
        providers.read_consolidated(spark, data_dir)
    )
    by_service = counts.select(
        *GEO_COLUMNS,
        *[
            F.col(f"{name.lower()}_total").alias(name)
            for name in rules.SERVICE_PATTERNS
        ],
    )
    return by_service.unpivot(GEO_COLUMNS, None, "servicio", "providers")


def kpi_operating_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of operating and suspended providers per municipality."""
    return dimensions.build_provider_counts(
        providers.read_consolidated(spark, data_dir)
    ).select(
        *GEO_COLUMNS,
        "total_prestadores",
        share("operativos_total", "total_prestadores", per=100).alias("pct_operativos"),
        share("suspendidos_total", "total_prestadores", per=100).alias(
            "pct_suspendidos"
        ),
    )


def kpi_stale_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = rules.SNAPSHOT_DATE,
    max_age_days: int = 365,
) -> DataFrame:
    """Return known municipalities that were never sampled or whose latest sample is older than ``max_age_days``."""
    # Skip deduplication and imputation, since neither affects a municipality or its latest sample date.
    staged_df, catalog_df = samples.read_inputs(spark, data_dir)
    sample_dates = samples.filter_valid_samples(
        samples.parse_samples(staged_df), catalog_df, as_of
    ).select(*GEO_COLUMNS, "fecha_muestra")
    provider_places = (
        providers.standardize_lenient(providers.read_registrations(spark, data_dir))
        .select(*GEO_COLUMNS)
        .distinct()
    )
    all_places = union_all(
        [
            sample_dates,
            prevent_filter_pushdown(
                providers.normalize_place_names(provider_places), GEO_COLUMNS
            ),
        ]
    )
    known_places = all_places.filter(
        all_of(F.col(name) != rules.UNKNOWN for name in GEO_COLUMNS)
    )
    age_days = F.datediff(F.lit(as_of), "fecha_ult_muestra")
    reason = F.when(age_days.isNull(), "never_sampled").when(
        age_days > max_age_days, "stale"
    )
    latest_df = known_places.groupBy(*GEO_COLUMNS).agg(
        F.max("fecha_muestra").alias("fecha_ult_muestra")
    )
    return latest_df.withColumns({"age_days": age_days, "reason": reason}).dropna(
        subset=["reason"]
    )


def municipality_scorecard(
    spark: SparkSession, data_dir: str, *, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Combine provider counts and water quality metrics per municipality with a full outer join."""
    provider_counts = dimensions.build_provider_counts(
        providers.normalize_place_names(providers.read_consolidated(spark, data_dir))
    )
    quality_scorecard = dimensions.build_quality_scorecard(
        samples.read_clean_readings(spark, data_dir, as_of)
    )
    count_columns = [
        "total_prestadores",
        "acueducto_total",
        "suspendidos_total",
        "puntos_monitoreo",
        "mediciones",
    ]
    defaults = dict.fromkeys(count_columns, 0) | dict.fromkeys(
        rules.SCORECARD_RANGES, "SIN_DATO"
    )
    joined_df = join_summaries(
        provider_counts, [quality_scorecard], GEO_COLUMNS, defaults, how="full"
    )
    return joined_df.select(
        *GEO_COLUMNS, *count_columns, "fecha_ult_muestra", *rules.SCORECARD_RANGES
    )


def provider_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct providers at the municipality, department and country levels."""
    conditions = dimensions.get_provider_count_conditions()
    flagged_df = providers.read_consolidated(spark, data_dir).withColumns(conditions)
    flagged_df = checkpoint_df(
        flagged_df.select(*GEO_COLUMNS, "provider_id", *conditions)
    )
    flags = {name: F.col(name) for name in conditions}
    levels = {
        "municipality": GEO_COLUMNS,
        "department": ["departamento"],
        "country": [],
    }
    counts = {
        level: count_distinct_filtered(flagged_df, keys, "provider_id", flags)
        for level, keys in levels.items()
    }
    return union_sources(counts, "level").fillna("", GEO_COLUMNS)


def monthly_quality_trend(
    spark: SparkSession, data_dir: str, *, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Compute the monthly median per department and parameter, and its month-over-month change."""
    series_keys = ["departamento", "parametro"]
    month_keys = [*series_keys, "month_start"]
    clean_df = samples.read_clean_readings(spark, data_dir, as_of).dropna(
        subset=["valor"]
    )
    readings = clean_df.withColumn("month_start", F.trunc("fecha_muestra", "month"))
    municipality_counts = readings.groupBy(*month_keys).agg(
        F.count_distinct("municipio").alias("municipalities")
    )
    # Window partitions hold one row per month, so they stay small regardless of the number of readings.
    window = Window.partitionBy(*series_keys).orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    previous_median = F.when(is_consecutive_month, F.lag("median").over(window))
    return (
        compute_group_median(readings, month_keys, "valor")
        .join(municipality_counts, month_keys)
        .select(
            *month_keys,
            F.col("n").alias("readings"),
            "municipalities",
            F.col("median").alias("valor_mediana"),
            previous_median.alias("previous_mediana"),
            (F.col("median") - previous_median).alias("difference"),
        )
    )
