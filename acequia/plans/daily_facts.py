"""Load the fact model from the clean layer as a single batch per run date, when no other process stages its input."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.operators.cleaning import add_missing_columns, union_all, union_sources
from acequia.operators.dedupe import deduplicate_by_max
from acequia.operators.expectations import validate
from acequia.operators.sieve import split_duplicate_candidates
from acequia.plans import facts, providers, quality, refresh, samples, staging, views
from acequia.runtime import (
    materialize,
    create_literal_df,
    checkpoint_df,
    run_concurrently,
)
from acequia.schemas import CONTACT_COLUMNS, GEO_COLUMNS
from acequia.sources.tables import read_table
from acequia.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

RUN_SCHEMA = "run_date date, table_name string, committed boolean, batch_keys bigint, inserted_rows bigint, total_rows bigint"


def build_provider_batch(consolidated: DataFrame, as_of: date) -> DataFrame:
    """Deduplicate providers by taking the maximum of each attribute, comparing the location columns as one struct."""
    attributes = ["nombre", "clasificacion", "place", *CONTACT_COLUMNS]
    with_location = consolidated.withColumn("place", F.struct(*GEO_COLUMNS)).select(
        "provider_id", *attributes
    )
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        with_location, ["provider_id"]
    )
    deduplicated = deduplicate_by_max(
        duplicate_candidates, ["provider_id"], attributes
    ).unionByName(unique_rows)
    return add_missing_columns(
        deduplicated.select("*", "place.*", F.lit(as_of).alias("load_date")),
        "tipo string",
    )


def build_service_batch(consolidated: DataFrame, as_of: date) -> DataFrame:
    """Convert each consolidated row to a service status record for the run date."""
    date_columns = [F.lit(as_of).alias(name) for name in ("fecha", "load_date")]
    return consolidated.select("provider_id", "servicio", "estado", *date_columns)


def build_quality_batch(daily: DataFrame, as_of: date) -> DataFrame:
    """Convert each daily median to a quality fact record."""
    renamed = daily.withColumnsRenamed(
        {"valor_mediana": "valor", "fecha_muestra": "fecha", "unidad_moda": "unidad"}
    )
    return renamed.withColumn("load_date", F.lit(as_of))


def _passes_expectation_suite(snapshot: Snapshot, suite: Sequence[Mapping]) -> bool:
    """Return whether both clean tables pass every expectation, logging any failures."""
    results = union_sources(
        {
            name: validate(snapshot.read(name), suite)
            for name in refresh.LAYERS["clean"]
        },
        "table",
    )
    failures = results.filter("not success").select("table", "expectation").collect()
    for table, expectation in failures:
        log.error("Nothing is loaded: %s fails %s", table, expectation)
    return not failures


def _build_run_batches(snapshot: Snapshot, as_of: date) -> dict[str, DataFrame]:
    """Build each target table's batch from the clean tables. Aggregates are materialized because loads reread them."""
    consolidated, clean = map(snapshot.read, refresh.LAYERS["clean"])
    builders = {
        "dim_prestador": lambda: materialize(
            build_provider_batch(consolidated, as_of), "providers", bulky=True
        ),
        "fact_servicio": lambda: build_service_batch(consolidated, as_of),
        "fact_calidad": lambda: materialize(
            build_quality_batch(views.aggregate_daily_quality(clean), as_of),
            "medians",
            bulky=True,
        ),
    }
    return dict(zip(builders, run_concurrently(snapshot.spark, builders.values())))


def refresh_facts(
    warehouse: Warehouse,
    sources: Mapping[str, staging.Source],
    as_of: date,
    catalog: samples.Catalog = rules.DEPARTMENTS,
    suite_path: str | None = None,
) -> DataFrame:
    """Run the daily pipeline: stage, clean and validate the raw sources, then load the three tables atomically.

    Nothing is loaded unless both clean tables pass the JSON expectation suite (the bundled one by default). Facts are
    append-only and reruns are idempotent. Returns one row per table with the run's ``committed`` flag, the number of
    distinct ``batch_keys``, the ``inserted_rows`` and the ``total_rows`` after the load.
    """
    suite = quality.load_suite(warehouse.spark, suite_path)
    refresh.RefreshPipeline(warehouse, sources, as_of, catalog).run(
        stop_after=refresh.LAYERS["clean"][-1], restart=True
    )
    with warehouse.transaction() as tx:
        for name, schema in facts.SCHEMAS.items():
            tx.create(name, schema)
        committed = _passes_expectation_suite(tx, suite)
        batches = _build_run_batches(tx, as_of)
        key_counts = facts.count_batch_keys(batches)
        insert_counts = (
            facts.apply_load(tx, batches) if committed else dict.fromkeys(batches, 0)
        )
    summary_rows = [
        (
            as_of,
            name,
            committed,
            key_counts[name],
            insert_counts[name],
            tx.row_count(name),
        )
        for name in batches
    ]
    return create_literal_df(warehouse.spark, summary_rows, RUN_SCHEMA)


def fact_model_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Load the fact model in two daily runs and return their combined summary.

    The run for the day before ``as_of`` reads the already staged tables; the ``as_of`` run ingests the new deliveries.
    """
    warehouse = Warehouse(spark, root)
    catalog = read_table(spark, data_dir, "cat_departamentos")
    sources_by_date = {
        as_of - timedelta(days=1): staging.get_staged_sources(data_dir),
        as_of: staging.get_archived_sources(data_dir),
    }
    return union_all(
        refresh_facts(warehouse, sources, run_date, catalog)
        for run_date, sources in sources_by_date.items()
    )


def dim_prestador(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Upsert the consolidated providers into the fact model's dimension."""
    batch = build_provider_batch(providers.read_consolidated(spark, data_dir), as_of)
    return facts.load_batches(
        Warehouse(spark, root), "dim_prestador", batch, facts.upsert_providers
    )


def fact_servicio(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Append each consolidated service's status for the run date and upsert the referenced providers.

    This is not a staged load and writes no ``load_log`` entry, so it can run before or after one for the same date.
    """
    warehouse = Warehouse(spark, root)
    consolidated = checkpoint_df(providers.read_consolidated(spark, data_dir))
    with warehouse.transaction() as tx:
        for name in ("dim_prestador", "fact_servicio"):
            tx.create(name, facts.SCHEMAS[name])
        facts.upsert_providers(tx, build_provider_batch(consolidated, as_of))
        facts.append_service_facts(tx, build_service_batch(consolidated, as_of))
    return warehouse.read("fact_servicio")


def fact_calidad(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Append the daily medians of the clean samples, for the days that the fact table does not have yet."""
    batch = build_quality_batch(
        samples.quality_daily(spark, data_dir, as_of=as_of), as_of
    )
    return facts.load_batches(
        Warehouse(spark, root), "fact_calidad", batch, facts.append_quality_facts
    )
