"""Streaming jobs for provider data. Each resumes from the warehouse at ``root``; see ``run_stream`` for ``every``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.operators.dedupe import DedupeSpec
from acequia.operators.skew import join_lookup
from acequia.plans import facts, providers, timelines
from acequia.runtime import checkpoint_df
from acequia.schemas import GEO_COLUMNS, PROVIDER_KEY, REGISTRY_COLUMNS
from acequia.sources.csv_files import parse_chunks
from acequia.sources.csv_pieces import PIECE_RECORDS, split_contents_into_chunks
from acequia.sources.tables import read_table, stream_table
from acequia.sources.warehouse import Transaction, Warehouse
from acequia.streaming.sink import run_stream

FIRST_RECORD_PER_KEY = DedupeSpec(PROVIDER_KEY, ["file_id", "record_no"])
LATEST_VERSION = DedupeSpec(
    ["provider_id"],
    ["-unix_date(last_load)"],
    {"first_load": "min(first_load)", "versions": "sum(versions)"},
)
LATEST_REPORT = DedupeSpec(
    ["provider_id", "servicio"],
    ["-unix_date(fecha)", "load_date", "estado is null", "estado"],
    {"reports": "sum(reports)"},
)


def merge_deliveries(tx: Transaction, deliveries: DataFrame) -> None:
    """Merge registry files into ``registry_arrivals``, keeping the lowest file ID per key in any arrival order."""
    chunks_df = split_contents_into_chunks(deliveries.select("file_id", "content"))
    # Record numbers are only used for ordering within a file, so gaps are acceptable.
    records_df = parse_chunks(
        chunks_df, REGISTRY_COLUMNS, F.col("piece_no") * PIECE_RECORDS
    )
    tx.fold(
        "registry_arrivals",
        providers.standardize_lenient(records_df),
        FIRST_RECORD_PER_KEY,
    )


def merge_versions(tx: Transaction, staged: DataFrame) -> None:
    """Upsert staged providers into ``current_providers``. An older version never overwrites a newer one."""
    audit_columns = {
        "first_load": F.col("load_date"),
        "last_load": F.col("load_date"),
        "versions": F.lit(1),
    }
    versions_df = (
        facts.prepare_provider_versions(staged)
        .withColumns(audit_columns)
        .drop("load_date")
    )
    tx.fold("current_providers", versions_df, LATEST_VERSION)


def merge_reports(tx: Transaction, staged: DataFrame, known: DataFrame) -> None:
    """Upsert reports for ``known`` providers into ``service_status``; append the rest to ``quarantine_reports``."""
    matched_ids_df = checkpoint_df(
        join_lookup(
            known.select("provider_id"),
            staged.select("provider_id").distinct(),
            ["provider_id"],
            "inner",
        )
    )
    tx.append(
        "quarantine_reports",
        join_lookup(staged, matched_ids_df, ["provider_id"], "left_anti"),
    )
    valid_df = facts.prepare_service_reports(
        join_lookup(staged, matched_ids_df, ["provider_id"], "left_semi")
    )
    tx.fold("service_status", valid_df.withColumn("reports", F.lit(1)), LATEST_REPORT)


def stream_registry_arrivals(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the consolidated provider table as registry files arrive."""
    stream = stream_table(spark, data_dir, "registry_files")
    return run_stream(
        stream, Warehouse(spark, root), "registry_arrivals", merge_deliveries, every
    ).drop("record_no")


def stream_provider_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each provider's latest staged version, tracking its first and last load dates and version count."""
    stream = stream_table(spark, data_dir, "dim_prestador_stage")
    return run_stream(
        stream, Warehouse(spark, root), "current_providers", merge_versions, every
    )


def stream_service_status(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest status per known provider and service, and return it with the provider's location."""
    locations_df = checkpoint_df(
        timelines.get_latest_provider_locations(
            read_table(spark, data_dir, "dim_prestador_stage")
        )
    )
    stream = stream_table(spark, data_dir, "fact_servicio_stage")
    handler = partial(merge_reports, known=locations_df)
    status_df = run_stream(
        stream, Warehouse(spark, root), "service_status", handler, every
    )
    return status_df.join(locations_df, "provider_id").select(
        "provider_id", "servicio", *GEO_COLUMNS, "fecha", "estado", "reports"
    )
