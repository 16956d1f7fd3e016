"""The daily refresh pipeline: stage, clean, validate, publish.

Each stage commits its tables together with a completion marker. An interrupted refresh therefore
resumes after its last completed stage, provided that its date and inputs are unchanged.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.operators.aggregates import join_summaries
from acequia.operators.checks import ForeignKeyError, QualityError, raise_on_failure
from acequia.operators.cleaning import add_missing_columns
from acequia.plans import dimensions, providers, quality, samples, staging, views
from acequia.runtime import create_literal_df, run_concurrently
from acequia.schemas import CONTACT_COLUMNS, GEO_COLUMNS, build_string_ddl
from acequia.sources.tables import read_table
from acequia.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

LAYERS = {
    "staging": tuple(staging.STAGED_COLUMNS),
    "clean": ("clean_staging", "clean_calidad"),
    "dimension": ("dim_geo", *dimensions.GEO_CHILDREN),
}

# Stages within a step are independent and run concurrently.
STEPS = (
    LAYERS["staging"],
    LAYERS["clean"],
    ("gate",),
    ("dim_geo",),
    dimensions.GEO_CHILDREN,
    ("geography",),
)
STAGES = [stage for step in STEPS for stage in step]


@dataclass(frozen=True)
class RefreshPipeline:
    """A daily warehouse refresh, with one source for each of ``stg_old``, ``stg_api`` and ``stg_new``.

    With ``strict``, the dimensions are built from the canonical provider table instead of the lenient one.
    """

    warehouse: Warehouse
    sources: Mapping[str, staging.Source]
    as_of: date
    catalog: samples.Catalog = rules.DEPARTMENTS
    strict: bool = False

    def run(self, stop_after: str | None = None, restart: bool = False) -> list[str]:
        """Run the pending stages, optionally only through ``stop_after``, and return their names.

        A failed stage is retried once. A failed quality gate raises QualityError and publishes nothing. A failed fetch
        from a required API raises ServiceError after the other sources are staged, and nothing else changes.
        With ``restart``, stages already completed by an unfinished run are rerun.
        """
        run_id, metadata = self._begin(restart)
        requested_stages = (
            STAGES[: STAGES.index(stop_after) + 1] if stop_after else STAGES
        )
        pending_stages = [
            stage
            for stage in requested_stages
            if metadata.get(f"refresh/{stage}") != run_id
        ]
        for step in STEPS:
            tasks = [
                partial(self._attempt, stage, run_id)
                for stage in step
                if stage in pending_stages
            ]
            if "gate" in step and "gate" in requested_stages:
                # Views are session-scoped, so a resumed run must register them again.
                tasks.append(lambda: views.register_views(self.warehouse.snapshot()))
            run_concurrently(self.warehouse.spark, tasks)
        return pending_stages

    def _begin(self, restart: bool) -> tuple[str, dict]:
        """Resume the unfinished run with the same inputs or start a new one. Return its ID and the commit metadata."""
        spark = self.warehouse.spark
        source_fingerprints = run_concurrently(
            spark,
            [
                partial(self.sources[name].fingerprint, spark)
                for name in LAYERS["staging"]
            ],
        )
        catalog_fingerprint = sorted(
            self.catalog.inputFiles()
            if isinstance(self.catalog, DataFrame)
            else self.catalog
        )
        input_hash = hashlib.sha256(
            repr(
                (self.as_of, self.strict, source_fingerprints, catalog_fingerprint)
            ).encode()
        ).hexdigest()
        with self.warehouse.transaction() as tx:
            last_run = tx.notes.get("refresh", {})
            is_finished = tx.notes.get(f"refresh/{STAGES[-1]}") == last_run.get("id")
            if restart or is_finished or last_run["inputs"] != input_hash:
                tx.notes["refresh"] = {"id": uuid.uuid4().hex, "inputs": input_hash}
        return tx.notes["refresh"]["id"], tx.notes

    def _attempt(self, stage: str, run_id: str, retries: int = 1) -> None:
        try:
            with staging.outages_recorded(
                self.warehouse
            ), self.warehouse.transaction() as tx:
                self._stages(tx)[stage]()
                tx.notes[f"refresh/{stage}"] = run_id
        except Exception as error:
            if isinstance(error, (QualityError, staging.ServiceError)) or not retries:
                raise
            log.warning("Stage %s failed and is tried again: %s", stage, error)
            self._attempt(stage, run_id, retries - 1)

    def _stages(self, tx: Transaction) -> dict[str, Callable[[], object]]:
        return {
            **{
                table: partial(source.stage, tx, table)
                for table, source in self.sources.items()
            },
            "clean_staging": lambda: tx.replace("clean_staging", self._providers(tx)),
            "clean_calidad": lambda: tx.replace(
                "clean_calidad", self._samples(tx), samples.YEARLY_LAYOUT
            ),
            "gate": lambda: raise_on_failure(
                quality.compute_warehouse_gate_metrics(tx, self.as_of)
            ),
            "dim_geo": lambda: dimensions.backfill_places(
                tx, *map(tx.read, LAYERS["clean"])
            ),
            "dim_prestadores": lambda: dimensions.publish_directory(
                tx, tx.read("clean_staging"), stored=True
            ),
            "dim_prestacion_geo": lambda: dimensions.publish_provider_counts(
                tx, tx.read("clean_staging"), stored=True
            ),
            "dim_calidad_geo": lambda: dimensions.publish_quality_scorecard(
                tx, tx.read("clean_calidad")
            ),
            "geography": lambda: dimensions.backfill_and_validate_geography(tx),
        }

    def _providers(self, snapshot: Snapshot) -> DataFrame:
        registrations_df = providers.union_registries(
            snapshot.read("stg_old"), snapshot.read("stg_api")
        )
        if self.strict:
            return add_missing_columns(
                providers.strict(registrations_df, self.catalog),
                build_string_ddl(CONTACT_COLUMNS),
            )
        return providers.consolidate_lenient(registrations_df)

    def _samples(self, snapshot: Snapshot) -> DataFrame:
        return samples.build_clean_samples(
            snapshot.read("stg_new"), self.catalog, self.as_of
        )


def _get_row_count(snapshot: Snapshot, table_name: str) -> int:
    return snapshot.row_count(table_name) if table_name in snapshot.tables else 0


def get_table_sizes(snapshot: Snapshot) -> DataFrame:
    """Return the layer and row count of each table that a refresh writes; the count is 0 if it was never published."""
    sizes = [
        (name, layer, _get_row_count(snapshot, name))
        for layer, table_names in LAYERS.items()
        for name in table_names
    ]
    return create_literal_df(
        snapshot.spark, sizes, "table_name string, layer string, row_count bigint"
    )


def build_place_overview(snapshot: Snapshot) -> DataFrame:
    """Join each location in ``dim_geo`` with its ``provider_rows`` count and the provider and quality summaries."""
    geo_df, directory_df, *summary_dfs = (
        snapshot.read(name, dimensions.SCHEMAS[name]) for name in LAYERS["dimension"]
    )
    provider_counts_df = directory_df.groupBy(*GEO_COLUMNS).agg(
        F.count("*").alias("provider_rows")
    )
    return join_summaries(
        geo_df, [provider_counts_df, *summary_dfs], GEO_COLUMNS, {"provider_rows": 0}
    )


def attempt_refresh(
    warehouse: Warehouse,
    data_dir: str,
    sources: Mapping[str, staging.Source],
    as_of: date,
    stop_after: str | None = None,
) -> Snapshot:
    """Refresh using the catalog in ``data_dir``. Log quality gate and API failures so the job can still report."""
    catalog_df = read_table(warehouse.spark, data_dir, "cat_departamentos")
    try:
        RefreshPipeline(warehouse, sources, as_of, catalog_df).run(stop_after)
    except ForeignKeyError:
        raise
    except (QualityError, staging.ServiceError) as error:
        log.error("Nothing was published. %s", error)
    return warehouse.snapshot()


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Refresh the warehouse from the source files and archived API pages, and return its table sizes."""
    return get_table_sizes(
        attempt_refresh(
            Warehouse(spark, root),
            data_dir,
            staging.get_archived_sources(data_dir),
            as_of,
        )
    )


def warehouse_refresh_next_run(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Publish the already staged tables, refresh from the next batch, and return metrics per location."""
    warehouse = Warehouse(spark, root)
    attempt_refresh(warehouse, data_dir, staging.get_staged_sources(data_dir), as_of)
    overview_df = build_place_overview(
        attempt_refresh(
            warehouse, data_dir, staging.get_archived_sources(data_dir), as_of
        )
    )
    provider_columns = ["total_prestadores", "operativos_total"]
    quality_columns = ["fecha_ult_muestra", "estado_ph", "mediciones"]
    return overview_df.select(
        *GEO_COLUMNS, *provider_columns, *quality_columns, "provider_rows"
    )


def warehouse_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Refresh through the provider dimension, resume in a second run, and return metrics per location."""
    sources = staging.get_archived_sources(data_dir)
    partial_snapshot = attempt_refresh(
        Warehouse(spark, root), data_dir, sources, as_of, stop_after="dim_prestadores"
    )
    overview_df = build_place_overview(
        attempt_refresh(
            Warehouse(spark, partial_snapshot.root), data_dir, sources, as_of
        )
    )
    provider_columns = [
        "provider_rows",
        "total_prestadores",
        "acueducto_total",
        "suspendidos_total",
    ]
    return overview_df.select(
        *GEO_COLUMNS,
        *provider_columns,
        "fecha_ult_muestra",
        "estado_ph",
        "estado_cloro",
        "mediciones",
    )


def outage_blocks_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Publish the already staged tables, then refresh from the next batch unless one of its API fetches failed.

    Continuing after a failed fetch would undercount providers. Return each table's row count, the
    ``last_run`` that wrote it (1, 2 or null), and the number of ``failed_pulls``.
    """
    warehouse = Warehouse(spark, root)
    first_snapshot = attempt_refresh(
        warehouse, data_dir, staging.get_staged_sources(data_dir), as_of
    )
    last_snapshot = attempt_refresh(
        warehouse,
        data_dir,
        staging.get_archived_sources(data_dir, require_service=True),
        as_of,
    )
    run_numbers = {
        first_snapshot.notes["refresh"]["id"]: 1,
        last_snapshot.notes["refresh"]["id"]: 2,
    }
    failed_pulls = last_snapshot.row_count(staging.FAILED_PULLS_TABLE)
    rows = [
        (
            name,
            _get_row_count(last_snapshot, name),
            run_numbers.get(last_snapshot.notes.get(f"refresh/{name}")),
            failed_pulls,
        )
        for table_names in LAYERS.values()
        for name in table_names
    ]
    return create_literal_df(
        spark,
        rows,
        "table_name string, row_count bigint, last_run int, failed_pulls bigint",
    )
