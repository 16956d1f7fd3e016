"""Incremental batch loads for the fact model: a provider dimension and two fact tables.

A batch is all staged rows with the same ``load_date``. Providers are upserted; facts are append-only and keep
their surrogate ids. Reloading a batch inserts no rows. Fact tables are partitioned by month, and a batch is
deduplicated only against the partitions it touches.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from acequia import rules
from acequia.functions.numbers import nan_to_null
from acequia.operators.checks import (
    ForeignKeyError,
    check_foreign_key,
    raise_on_failure,
)
from acequia.operators.cleaning import drop_blank_rows, union_all, union_sources
from acequia.operators.dedupe import keep_first
from acequia.operators.loads import assign_surrogate_ids, upsert
from acequia.operators.sieve import split_join_candidates, split_duplicate_candidates
from acequia.operators.sketches import distinct_sketch
from acequia.operators.skew import fits_broadcast
from acequia.runtime import (
    materialize,
    create_literal_df,
    compute_scalar,
    run_concurrently,
)
from acequia.schemas import (
    TABLE_SCHEMAS,
    GEO_COLUMNS,
    PROVIDER_ATTRIBUTES,
    QUALITY_FACT_KEY,
    SERVICE_FACT_KEY,
)
from acequia.sources.tables import read_table
from acequia.sources.warehouse import TableLayout, Transaction, Warehouse

log = logging.getLogger(__name__)

SCHEMAS = {
    "dim_prestador": TABLE_SCHEMAS["dim_prestador_stage"],
    "fact_servicio": "id bigint, " + TABLE_SCHEMAS["fact_servicio_stage"],
    "fact_calidad": "id bigint, " + TABLE_SCHEMAS["fact_calidad_stage"],
}
MONTHLY_LAYOUT = TableLayout("year(fecha) * 100 + month(fecha)", ["fecha"])
LOG_SCHEMA = (
    "load_date date, table_name string, committed boolean, "
    "staged_rows bigint, inserted_rows bigint, updated_rows bigint, total_rows bigint"
)


def prepare_provider_versions(stage: DataFrame) -> DataFrame:
    """Return the staged provider rows with a non-blank ``provider_id``."""
    return drop_blank_rows(stage, ["provider_id"]).select(
        "provider_id", *PROVIDER_ATTRIBUTES, "load_date"
    )


def prepare_service_reports(stage: DataFrame) -> DataFrame:
    """The staged reports that name a provider. They are about water, on the load date, unless they say."""
    reports = drop_blank_rows(stage, ["provider_id"]).fillna(
        {"servicio": rules.DEFAULT_SERVICE}
    )
    return reports.withColumn("fecha", F.coalesce("fecha", "load_date"))


def readings(stage: DataFrame) -> DataFrame:
    """The staged readings that name a place and a parameter. Undated ones are of the load date."""
    valid_df = stage.dropna(subset=[*GEO_COLUMNS, "parametro"])
    return valid_df.withColumns(
        {"fecha": F.coalesce("fecha", "load_date"), "valor": nan_to_null("valor")}
    )


def unknown_providers(report_stage: DataFrame, provider_stage: DataFrame) -> DataFrame:
    """Count orphan reports per load and not-yet-staged provider, with the provider's first staging date, if any."""
    first_staged_df = provider_stage.groupBy("provider_id").agg(
        F.min("load_date").alias("first_staged")
    )
    report_counts = (
        prepare_service_reports(report_stage)
        .groupBy("load_date", "provider_id")
        .agg(F.count("*").alias("orphan_rows"))
    )
    is_orphan = F.isnull("first_staged") | (F.col("first_staged") > F.col("load_date"))
    return (
        report_counts.join(first_staged_df, "provider_id", "left")
        .filter(is_orphan)
        .select(*report_counts.columns, "first_staged")
    )


def upsert_providers(tx: Transaction, batch: DataFrame) -> int:
    """Upsert a batch into ``dim_prestador`` and return the inserted row count. A duplicate id fails the batch."""
    initial_count = tx.row_count("dim_prestador")
    updates_df = prepare_provider_versions(batch)
    unchanged_df, candidates_df = split_join_candidates(
        tx.read("dim_prestador"), updates_df, ["provider_id"]
    )
    merged_df = upsert(candidates_df, updates_df, ["provider_id"]).unionByName(
        unchanged_df
    )
    return tx.replace("dim_prestador", merged_df) - initial_count


def _append_facts(tx: Transaction, name: str, df: DataFrame, keys: list[str]) -> int:
    # Deduplicate by key within the batch, preferring rows with non-null values.
    value_columns = df.drop(*keys, "load_date").columns
    unique_df, candidates_df = split_duplicate_candidates(df, keys)
    new_df = unique_df.unionByName(
        keep_first(candidates_df, keys, [*map(F.isnull, value_columns), *value_columns])
    )
    if tx.folders(name):
        batch_keys_df = df.select(*keys)
        months, can_broadcast = compute_scalar(
            batch_keys_df,
            F.struct(MONTHLY_LAYOUT.touched(), fits_broadcast(batch_keys_df)),
        )
        existing_keys_df = tx.read(name, partitions=months).select(*keys)
        # Pre-filter the existing keys so that only possible matches with the batch are shuffled.
        if can_broadcast:
            existing_keys_df = existing_keys_df.join(
                F.broadcast(batch_keys_df), keys, "left_semi"
            )
        else:
            _, existing_keys_df = split_join_candidates(
                existing_keys_df, batch_keys_df, keys
            )
        new_df = new_df.join(existing_keys_df, keys, "left_anti")
    return tx.append(
        name, assign_surrogate_ids(new_df, keys, tx.row_count(name)), MONTHLY_LAYOUT
    )


def append_service_facts(tx: Transaction, batch: DataFrame) -> int:
    """Append a batch's rows with new keys to ``fact_servicio`` and return the inserted row count."""
    return _append_facts(
        tx, "fact_servicio", prepare_service_reports(batch), SERVICE_FACT_KEY
    )


def append_quality_facts(tx: Transaction, batch: DataFrame) -> int:
    """Append a batch's rows with new keys to ``fact_calidad`` and return the inserted row count."""
    return _append_facts(tx, "fact_calidad", readings(batch), QUALITY_FACT_KEY)


def _collect_load_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct load dates. There is at most one per day, so they are safe to collect."""
    return sorted(
        row["load_date"] for row in df.select("load_date").distinct().collect()
    )


def _partition_by_load_date(stage: DataFrame) -> DataFrame:
    """Materialize a staging table partitioned by ``load_date`` to avoid a full scan for every load."""
    return materialize(stage, "loads", partition_by="load_date")


def load_batches(
    warehouse: Warehouse,
    name: str,
    stage: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], int],
) -> DataFrame:
    """Apply staged batches to a table in date order, one transaction per batch, and return the table."""
    with warehouse.transaction() as tx:
        tx.create(name, SCHEMAS[name])
    stage = _partition_by_load_date(stage)
    for load_date in _collect_load_dates(stage):
        with warehouse.transaction() as tx:
            apply_batch(tx, stage.filter(F.col("load_date") == load_date))
    return warehouse.read(name)


def apply_load(tx: Transaction, batches: Mapping[str, DataFrame]) -> dict[str, int]:
    """Apply one load and return the inserted row count per table.

    Raises ForeignKeyError before any write if a report's provider is in neither the dimension nor the load.
    """
    known_providers = union_all(
        [tx.read("dim_prestador"), prepare_provider_versions(batches["dim_prestador"])]
    )
    reports = prepare_service_reports(batches["fact_servicio"])
    raise_on_failure(
        check_foreign_key(
            "unknown_providers", reports, known_providers, ["provider_id"]
        ),
        ForeignKeyError,
    )
    loaders = zip(
        SCHEMAS, [upsert_providers, append_service_facts, append_quality_facts]
    )
    return dict(
        zip(
            SCHEMAS,
            run_concurrently(
                tx.spark,
                [partial(loader, tx, batches[name]) for name, loader in loaders],
            ),
        )
    )


def count_batch_keys(batches: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count a load's distinct keys per table, including keys that already exist in the table."""
    key_dfs = {
        "dim_prestador": prepare_provider_versions(batches["dim_prestador"]).select(
            "provider_id"
        ),
        "fact_servicio": prepare_service_reports(batches["fact_servicio"]).select(
            *SERVICE_FACT_KEY
        ),
        "fact_calidad": readings(batches["fact_calidad"]).select(*QUALITY_FACT_KEY),
    }
    splits = {
        name: split_duplicate_candidates(df, df.columns) for name, df in key_dfs.items()
    }
    distinct_keys_df = union_sources(
        {
            name: unique_df.union(candidates_df.distinct())
            for name, (unique_df, candidates_df) in splits.items()
        },
        "table",
    )
    return dict.fromkeys(key_dfs, 0) | dict(
        distinct_keys_df.groupBy("table").count().collect()
    )


def _append_load_log(
    tx: Transaction, load_stats: Row, inserted_counts: Mapping[str, int] | None
) -> None:
    """Append one row per table to ``load_log``. ``inserted_counts`` is None for a rejected load."""
    log_rows = []
    for name in SCHEMAS:
        inserted = inserted_counts[name] if inserted_counts else 0
        updated = (
            load_stats["identified"] - inserted
            if inserted_counts and name == "dim_prestador"
            else 0
        )
        log_rows.append(
            (
                load_stats["load_date"],
                name,
                bool(inserted_counts),
                load_stats[name],
                inserted,
                updated,
                tx.row_count(name),
            )
        )
    tx.append("load_log", create_literal_df(tx.spark, log_rows, LOG_SCHEMA).coalesce(1))


def load_fact_model(warehouse: Warehouse, stages: Mapping[str, DataFrame]) -> DataFrame:
    """Load the three tables from staging, one transaction per load date, and return ``load_log``.

    Log entries are committed atomically with the data, so an interrupted run can safely be restarted.
    Loads already in the log are skipped, including rejected ones, so stage corrections under a new date.
    """
    with warehouse.transaction() as tx:
        for name, schema in {**SCHEMAS, "load_log": LOG_SCHEMA}.items():
            tx.create(name, schema)
    count_sources = {
        **stages,
        "identified": prepare_provider_versions(stages["dim_prestador"]),
    }
    load_dates_df = union_sources(
        {name: df.select("load_date") for name, df in count_sources.items()}, "table"
    )
    load_stats_df = load_dates_df.groupBy("load_date").agg(
        *[F.count_if(F.col("table") == name).alias(name) for name in count_sources]
    )

    pending_loads = sorted(
        load_stats_df.join(tx.read("load_log"), "load_date", "left_anti").collect()
    )
    is_pending = F.col("load_date").isin(
        [load_stats["load_date"] for load_stats in pending_loads]
    )
    partitioned_stages = run_concurrently(
        warehouse.spark,
        [
            partial(_partition_by_load_date, stages[name].filter(is_pending))
            for name in SCHEMAS
        ],
    )
    for load_stats in pending_loads:
        batches = {
            name: df.filter(F.col("load_date") == load_stats["load_date"])
            for name, df in zip(SCHEMAS, partitioned_stages)
        }
        try:
            with warehouse.transaction() as tx:
                _append_load_log(tx, load_stats, apply_load(tx, batches))
        except ForeignKeyError as error:
            log.warning("Load of %s refused. %s", load_stats["load_date"], error)
            with warehouse.transaction() as tx:
                _append_load_log(tx, load_stats, None)
    return warehouse.read("load_log")


def load_dim_prestador(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert the staged provider batches in date order."""
    stage = read_table(spark, data_dir, "dim_prestador_stage")
    return load_batches(
        Warehouse(spark, root), "dim_prestador", stage, upsert_providers
    )


def load_fact_servicio(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Append the staged service report batches, rejecting any batch that references an unknown provider.

    The unknown providers are written to ``fact_servicio_refused``.
    """
    warehouse = Warehouse(spark, root)
    stage = read_table(spark, data_dir, "fact_servicio_stage")
    rejected_dates = _collect_load_dates(
        warehouse.replace(
            "fact_servicio_refused", orphan_service_facts(spark, data_dir)
        )
    )
    for load_date in rejected_dates:
        log.warning("Batch of %s refused: it names unknown providers", load_date)
    valid_df = stage.filter(~F.col("load_date").isin(rejected_dates))
    return load_batches(warehouse, "fact_servicio", valid_df, append_service_facts)


def load_fact_calidad(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Append the staged reading batches, deduplicated by municipality, parameter and date."""
    stage = read_table(spark, data_dir, "fact_calidad_stage")
    return load_batches(
        Warehouse(spark, root), "fact_calidad", stage, append_quality_facts
    )


def load_model(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Load the dimension and both fact tables together, and return the load log."""
    stages = {name: read_table(spark, data_dir, f"{name}_stage") for name in SCHEMAS}
    return load_fact_model(Warehouse(spark, root), stages)


def orphan_service_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unknown providers that cause service report batches to be rejected."""
    stages = (
        read_table(spark, data_dir, name)
        for name in ("fact_servicio_stage", "dim_prestador_stage")
    )
    return unknown_providers(*stages)


def approx_provider_counts(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Estimate distinct providers per service, both per load and cumulatively.

    One HyperLogLog sketch per service and load is stored in ``provider_sketches``. Later runs build sketches
    only for new loads and compute the cumulative counts by merging sketches.
    """
    reports = prepare_service_reports(
        read_table(spark, data_dir, "fact_servicio_stage")
    )
    with Warehouse(spark, root).transaction() as tx:
        if "provider_sketches" in tx.tables:
            reports = reports.filter(
                ~F.col("load_date").isin(
                    _collect_load_dates(tx.read("provider_sketches"))
                )
            )
        aggregates = F.count("*").alias("reports"), distinct_sketch(
            "provider_id"
        ).alias("sketch")
        tx.append(
            "provider_sketches",
            reports.groupBy("servicio", "load_date").agg(*aggregates),
        )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("servicio").orderBy("load_date")
    )
    estimates = {
        "providers_in_load": F.hll_sketch_estimate("sketch"),
        "providers_to_date": F.hll_sketch_estimate(cumulative_sketch),
    }
    return tx.read("provider_sketches").withColumns(estimates).drop("sketch")
