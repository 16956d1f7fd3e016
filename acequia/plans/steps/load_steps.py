"""Dry runs of the load operators. Each step returns the resulting table without writing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.operators import loads
from acequia.operators.dedupe import keep_first
from acequia.plans import facts
from acequia.runtime import compute_scalar
from acequia.schemas import CONTACT_COLUMNS, GEO_COLUMNS, SERVICE_FACT_KEY
from acequia.sources.tables import read_table, read_tables

FIRST_REPORT_ORDER = ["load_date", "estado"]


def _split_latest_load(staged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_latest = F.col("load_date") == compute_scalar(staged_df, F.max("load_date"))
    return staged_df.filter(~is_latest), staged_df.filter(is_latest)


def _read_providers_and_latest_batch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    history_df, batch_df = _split_latest_load(
        facts.prepare_provider_versions(
            read_table(spark, data_dir, "dim_prestador_stage")
        )
    )
    return (
        keep_first(history_df, ["provider_id"], [-F.unix_date("load_date")]),
        batch_df,
    )


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch into the providers from earlier loads."""
    return loads.upsert(
        *_read_providers_and_latest_batch(spark, data_dir), ["provider_id"]
    )


def upsert_preserving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch into the providers from earlier loads, preserving their contact columns."""
    return loads.upsert(
        *_read_providers_and_latest_batch(spark, data_dir),
        ["provider_id"],
        preserve=CONTACT_COLUMNS,
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service reports from earlier loads plus those in the latest batch that have a new key."""
    history_df, batch_df = _split_latest_load(
        facts.prepare_service_reports(
            read_table(spark, data_dir, "fact_servicio_stage")
        )
    )
    target_df = keep_first(history_df, SERVICE_FACT_KEY, FIRST_REPORT_ORDER)
    return loads.insert_if_absent(
        target_df, batch_df, SERVICE_FACT_KEY, FIRST_REPORT_ORDER
    )


def union_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null location keys in the fact model's staged providers and readings."""
    tables = read_tables(spark, data_dir, "dim_prestador_stage", "fact_calidad_stage")
    return loads.distinct_keys(tables.values(), GEO_COLUMNS).dropna()


def backfill_parent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location keys to backfill into the stored geography before the fact model can reference it."""
    parent_df = loads.distinct_keys(
        [read_table(spark, data_dir, "stored_prestadores")], GEO_COLUMNS
    )
    return loads.find_missing_parent_keys(
        parent_df, [union_distinct_keys(spark, data_dir)], GEO_COLUMNS
    )


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an integer surrogate key to each location in the fact model."""
    return loads.assign_surrogate_ids(union_distinct_keys(spark, data_dir), GEO_COLUMNS)
