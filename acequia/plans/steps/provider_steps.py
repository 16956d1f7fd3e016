"""Run individual registry merge rules. ``source_rank`` is 0 for the CSV source and 1 for the API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.functions import text
from acequia.operators.cleaning import map_columns
from acequia.operators.dedupe import keep_first
from acequia.plans import dimensions, providers, views
from acequia.plans.providers import (
    ARRIVAL_ORDER_COLUMNS,
    IDENTITY_COLUMNS,
    read_registrations,
)
from acequia.schemas import CONTACT_COLUMNS, PROVIDER_KEY
from acequia.sources.tables import read_table


def _count_spellings(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    grouped = read_registrations(spark, data_dir).groupBy(
        F.col(column).alias("spelling")
    )
    return grouped.agg(F.count("*").alias("row_count"))


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop registrations with a null name, service location or service. Blank strings are kept."""
    required_columns = ["nombre", *providers.SERVICE_PLACE_RENAMES, "servicio"]
    return (
        read_registrations(spark, data_dir)
        .select(*ARRIVAL_ORDER_COLUMNS, *required_columns)
        .dropna(subset=required_columns)
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the CSV registry's contact columns and convert blank strings to null."""
    return map_columns(
        read_table(spark, data_dir, "stg_old").select("seq", *CONTACT_COLUMNS),
        CONTACT_COLUMNS,
        text.blank_to_null,
    )


def coalesce_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's name, location and service, filling blanks from its address or marking them unknown."""
    return providers.standardize_lenient(read_registrations(spark, data_dir)).select(
        *ARRIVAL_ORDER_COLUMNS, *IDENTITY_COLUMNS
    )


def entity_key_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete registration's ``provider_id`` in the canonical table."""
    return providers.standardize_strict(read_registrations(spark, data_dir)).select(
        *ARRIVAL_ORDER_COLUMNS, "provider_id"
    )


def entity_key_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's ``provider_id`` in the consolidated table."""
    return providers.standardize_lenient(read_registrations(spark, data_dir)).select(
        *ARRIVAL_ORDER_COLUMNS, "provider_id"
    )


def canonicalize_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw service value with its row count and canonical value."""
    service = text.canonicalize(
        "spelling", rules.SERVICE_PATTERNS, text.fold("spelling")
    )
    return _count_spellings(spark, data_dir, "servicio").withColumn("servicio", service)


def canonicalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw status value with its row count and canonical value."""
    status = text.canonicalize(
        "spelling", rules.STATUS_PATTERNS, F.lit(rules.OTHER_STATUS)
    )
    return _count_spellings(spark, data_dir, "estado").withColumn("estado", status)


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate canonical rows by provider, service and location, with the row count per key in ``copies``."""
    standardized_df = providers.standardize_strict(
        read_registrations(spark, data_dir)
    ).select(*ARRIVAL_ORDER_COLUMNS, *PROVIDER_KEY)
    return keep_first(
        standardized_df, PROVIDER_KEY, ARRIVAL_ORDER_COLUMNS, copies=F.count("*")
    )


def dedupe_source_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consolidated providers by source priority, with the API row count per key in ``api_rows``."""
    standardized_df = providers.standardize_lenient(
        read_registrations(spark, data_dir)
    ).select(*ARRIVAL_ORDER_COLUMNS, *PROVIDER_KEY)
    return keep_first(
        standardized_df,
        PROVIDER_KEY,
        ARRIVAL_ORDER_COLUMNS,
        api_rows=F.count_if(F.col("source_rank") == 1),
    )


def collapse_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the upsert batch for the provider dimension, with one row per provider and municipality."""
    return dimensions.build_provider_directory(
        providers.read_consolidated(spark, data_dir)
    ).drop("es_publica")


def preview_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the provider preview, which omits the contact columns, directly from the staged tables."""
    return views.publish_provider_preview(providers.read_consolidated(spark, data_dir))
