"""The published dimensional model: a geography dimension and three child tables that reference it.

Publishing uses upserts, so locations and providers removed from the sources remain in the warehouse. ``stored``
indicates that the provider data is materialized and cheap to rescan, which lets most rows skip the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.functions.ranges import threshold_status
from acequia.functions.text import any_of
from acequia.operators.aggregates import count_distinct_filtered, build_aggregate_report
from acequia.operators.checks import (
    ForeignKeyError,
    check_foreign_key,
    raise_on_failure,
)
from acequia.operators.cleaning import union_all, union_sources
from acequia.operators.dedupe import deduplicate_by_max
from acequia.operators.loads import distinct_keys, find_missing_parent_keys, upsert
from acequia.plans import providers, samples
from acequia.runtime import checkpoint_df, run_concurrently
from acequia.schemas import CONTACT_COLUMNS, GEO_COLUMNS, build_string_ddl
from acequia.sources.tables import read_table
from acequia.sources.warehouse import Snapshot, Transaction, Warehouse

GEO_CHILDREN = ("dim_prestadores", "dim_prestacion_geo", "dim_calidad_geo")
DIRECTORY_KEY = [*GEO_COLUMNS, "provider_id"]
DIRECTORY_ATTRIBUTES = [
    "nombre",
    "servicio",
    "estado",
    "clasificacion",
    *CONTACT_COLUMNS,
]
PROVIDER_COUNT_COLUMNS = ["total_prestadores", *rules.PROVIDER_COUNTERS]

SCHEMAS = {
    "dim_geo": build_string_ddl(GEO_COLUMNS),
    "dim_prestadores": f"{build_string_ddl([*DIRECTORY_KEY, *DIRECTORY_ATTRIBUTES])}, es_publica boolean",
    "dim_prestacion_geo": ", ".join(
        [
            build_string_ddl(GEO_COLUMNS),
            *[f"{name} bigint" for name in PROVIDER_COUNT_COLUMNS],
        ]
    ),
    "dim_calidad_geo": (
        f"{build_string_ddl(GEO_COLUMNS)}, fecha_ult_muestra date, estado_ph string, estado_cloro string, "
        "puntos_monitoreo bigint, mediciones bigint, parametros_distintos bigint"
    ),
}


def build_provider_directory(
    consolidated: DataFrame, stored: bool = False
) -> DataFrame:
    """Deduplicate to one row per provider and municipality. The public ownership flag is set manually later."""
    deduplicated = deduplicate_by_max(
        consolidated, DIRECTORY_KEY, DIRECTORY_ATTRIBUTES, stored
    )
    return deduplicated.withColumn("es_publica", F.lit(None).cast("boolean"))


def get_provider_count_conditions() -> dict[str, Column]:
    """Return the filter condition for each provider count column."""
    conditions = {
        name: F.col(source_col).contains(substring)
        for name, (source_col, substring) in rules.PROVIDER_COUNTERS.items()
    }
    return {"total_prestadores": F.lit(True), **conditions}


def build_provider_counts(consolidated: DataFrame, stored: bool = False) -> DataFrame:
    """Count distinct providers per municipality: in total, by service and by status."""
    return count_distinct_filtered(
        consolidated,
        GEO_COLUMNS,
        "provider_id",
        get_provider_count_conditions(),
        stored,
    )


def range_alert_aggregates(parameter: Column | str) -> list[Column]:
    """Return one aggregate per scorecard status that flags whether any reading of a parameter is out of range."""
    return [
        F.bool_or(rule.broken(parameter, "valor")).alias(name)
        for name, rule in rules.SCORECARD_RANGES.items()
    ]


def range_status_aggregates(parameter: Column | str) -> list[Column]:
    """Return aggregates that roll up the ``range_alert_aggregates`` flags across a location's parameters."""
    range_rules = rules.SCORECARD_RANGES.items()
    return [
        threshold_status(rule.applies(parameter), F.col(name)).alias(name)
        for name, rule in range_rules
    ]


def build_quality_scorecard(clean: DataFrame) -> DataFrame:
    """Summarize each municipality: latest sample date, pH and chlorine status, and point, reading and parameter counts.

    Readings are pre-aggregated by parameter and by sampling point separately, which yields far fewer rows than
    grouping by both. The input is scanned twice.
    """
    parameter_stats = clean.groupBy(*GEO_COLUMNS, "parametro").agg(
        F.max("fecha_muestra").alias("latest"),
        F.count("*").alias("readings"),
        *range_alert_aggregates("parametro"),
    )
    sampling_points = (
        clean.fillna({"nombre_punto": ""})
        .select(*GEO_COLUMNS, "nombre_punto")
        .distinct()
    )
    return (
        union_all([parameter_stats, sampling_points])
        .groupBy(*GEO_COLUMNS)
        .agg(
            F.max("latest").alias("fecha_ult_muestra"),
            *range_status_aggregates("parametro"),
            F.count("nombre_punto").alias("puntos_monitoreo"),
            F.sum("readings").alias("mediciones"),
            F.count("parametro").alias("parametros_distintos"),
        )
    )


def _upsert(
    tx: Transaction,
    table_name: str,
    batch: DataFrame,
    keys: list[str],
    preserve: tuple = (),
) -> None:
    if tx.folders(table_name):
        batch = upsert(tx.read(table_name), batch, keys, preserve, check_keys=False)
    tx.replace(table_name, batch)


def publish_directory(
    tx: Transaction, consolidated: DataFrame, stored: bool = False
) -> None:
    """Upsert ``dim_prestadores``, preserving the existing ownership flags."""
    _upsert(
        tx,
        "dim_prestadores",
        build_provider_directory(consolidated, stored),
        DIRECTORY_KEY,
        preserve=("es_publica",),
    )


def publish_provider_counts(
    tx: Transaction, consolidated: DataFrame, stored: bool = False
) -> None:
    """Upsert ``dim_prestacion_geo``."""
    _upsert(
        tx,
        "dim_prestacion_geo",
        build_provider_counts(consolidated, stored),
        GEO_COLUMNS,
    )


def publish_quality_scorecard(tx: Transaction, clean: DataFrame) -> None:
    """Upsert ``dim_calidad_geo``."""
    _upsert(tx, "dim_calidad_geo", build_quality_scorecard(clean), GEO_COLUMNS)


def backfill_places(tx: Transaction, *tables: DataFrame) -> None:
    """Append any locations in ``tables`` that are missing from ``dim_geo``."""
    tx.create("dim_geo", SCHEMAS["dim_geo"])
    tx.append(
        "dim_geo", find_missing_parent_keys(tx.read("dim_geo"), tables, GEO_COLUMNS)
    )


def build_orphan_report(snapshot: Snapshot) -> DataFrame:
    """Return one metric per child table, counting the rows whose location is missing from ``dim_geo``."""
    parent = snapshot.read("dim_geo")
    return checkpoint_df(
        union_all(
            check_foreign_key(name, snapshot.read(name), parent, GEO_COLUMNS)
            for name in GEO_CHILDREN
        )
    )


def backfill_and_validate_geography(tx: Transaction) -> DataFrame:
    """Backfill ``dim_geo`` from its child tables, then raise ForeignKeyError if any orphan rows remain."""
    backfill_places(tx, *map(tx.read, GEO_CHILDREN))
    report = build_orphan_report(tx)
    raise_on_failure(report, ForeignKeyError)
    return report


def summarize_backfill(parent: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Summarize the keys that each child table adds to the parent when backfilled in the given order."""
    combined = union_sources(
        {
            name: df.select(*GEO_COLUMNS)
            for name, df in {"parent": parent, **children}.items()
        },
        "table",
    )
    location_counts = combined.groupBy(*GEO_COLUMNS).agg(
        *[F.count_if(F.col("table") == n).alias(n) for n in ["parent", *children]]
    )
    report_rows, processed_tables = [], ["parent"]
    for name in children:
        already_exists = any_of(F.col(table) > 0 for table in processed_tables)
        orphan_count = F.when(F.col("parent") == 0, F.col(name))
        report_rows.append(
            {
                "child_table": name,
                "child_rows": F.coalesce(F.sum(name), F.lit(0)),
                "orphans_before": F.coalesce(F.sum(orphan_count), F.lit(0)),
                "pairs_added": F.count_if(~already_exists & (F.col(name) > 0)),
                "parent_rows": F.count_if(already_exists | (F.col(name) > 0)),
            }
        )
        processed_tables.append(name)
    return build_aggregate_report(location_counts, report_rows)


def bootstrap_from_stored_providers(
    tx: Transaction, data_dir: str, table_name: str
) -> None:
    """Initialize ``dim_prestadores`` or ``dim_geo`` from a previous run's providers if the table does not exist."""
    if table_name not in tx.tables:
        stored = read_table(tx.spark, data_dir, "stored_prestadores")
        directory = stored.select(*DIRECTORY_KEY, *DIRECTORY_ATTRIBUTES, "es_publica")
        tx.replace(
            table_name,
            {
                "dim_geo": distinct_keys([stored], GEO_COLUMNS),
                "dim_prestadores": directory,
            }[table_name],
        )


def dim_geo(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Add the locations from both clean tables to the geography dimension and flag the new ones."""
    # Deduplication and imputation do not change the set of locations, so they are skipped.
    registrations = providers.standardize_lenient(
        providers.read_registrations(spark, data_dir)
    )
    staged, catalog = samples.read_inputs(spark, data_dir)
    with Warehouse(spark, root).transaction() as tx:
        bootstrap_from_stored_providers(tx, data_dir, "dim_geo")
        existing = tx.read("dim_geo").withColumn("is_new", F.lit(False))
        backfill_places(
            tx,
            registrations,
            samples.filter_valid_samples(samples.parse_samples(staged), catalog, as_of),
        )
    return (
        tx.read("dim_geo").join(existing, GEO_COLUMNS, "left").fillna({"is_new": True})
    )


def dim_prestadores(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert the consolidated providers into the stored provider dimension."""
    with Warehouse(spark, root).transaction() as tx:
        bootstrap_from_stored_providers(tx, data_dir, "dim_prestadores")
        publish_directory(tx, providers.read_consolidated(spark, data_dir))
    return tx.read("dim_prestadores")


def dim_prestacion_geo(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Publish provider counts per municipality."""
    with Warehouse(spark, root).transaction() as tx:
        publish_provider_counts(tx, providers.read_consolidated(spark, data_dir))
    return tx.read("dim_prestacion_geo")


def dim_calidad_geo(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Publish the water-quality scorecard per municipality."""
    with Warehouse(spark, root).transaction() as tx:
        publish_quality_scorecard(
            tx, samples.read_clean_readings(spark, data_dir, as_of)
        )
    return tx.read("dim_calidad_geo")


def geo_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Publish the three child tables, backfill the geography dimension from them, and return a backfill summary."""
    warehouse = Warehouse(spark, root)
    publishers = [
        lambda: dim_prestadores(spark, data_dir, root=warehouse.root),
        lambda: dim_prestacion_geo(spark, data_dir, root=warehouse.root),
        lambda: dim_calidad_geo(spark, data_dir, root=warehouse.root, as_of=as_of),
    ]
    children = dict(zip(GEO_CHILDREN, run_concurrently(spark, publishers)))
    with warehouse.transaction() as tx:
        bootstrap_from_stored_providers(tx, data_dir, "dim_geo")
        summary = summarize_backfill(tx.read("dim_geo"), children)
        orphan_counts = (
            backfill_and_validate_geography(tx)
            .select("metric", "value")
            .toDF("child_table", "orphans_after")
        )
    return summary.join(orphan_counts, "child_table")


def directory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the provider upsert, counting the stored values it would keep, fill, change or nullify per attribute."""
    batch = build_provider_directory(
        providers.read_consolidated(spark, data_dir)
    ).alias("new")
    matched = (
        read_table(spark, data_dir, "stored_prestadores")
        .alias("old")
        .join(batch, DIRECTORY_KEY)
    )
    report_rows = []
    for name in DIRECTORY_ATTRIBUTES:
        old = F.col(f"old.{name}")
        new = F.col(f"new.{name}")
        report_rows.append(
            {
                "columna": name,
                "unchanged": F.count_if(old.eqNullSafe(new)),
                "filled": F.count_if(old.isNull() & new.isNotNull()),
                "changed": F.count_if(old != new),
                "erased": F.count_if(old.isNotNull() & new.isNull()),
            }
        )
    return build_aggregate_report(matched, report_rows)
