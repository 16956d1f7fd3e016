"""Export validated warehouse tables as standalone Parquet directories for dashboard tools."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.operators.checks import QualityError, raise_on_failure
from acequia.operators.cleaning import union_sources
from acequia.operators.profiling import summarize_columns, value_counts
from acequia.plans import quality, refresh, staging, views
from acequia.runtime import create_literal_df, checkpoint_df, make_scratch_path
from acequia.sources.exports import export_tables
from acequia.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPORTED_TABLES = (
    *refresh.LAYERS["dimension"],
    "v_clean_preview",
    "v_clean_calidad_preview",
    "v_clean_calidad_agg",
)
INVENTORY_SCHEMA = "table_name string, columna string, tipo string, row_count bigint, non_null bigint, distinct_values bigint"


def export(
    warehouse: Warehouse,
    export_dir: str,
    as_of: date,
    table_names: Sequence[str] = EXPORTED_TABLES,
) -> dict[str, str]:
    """Validate the clean tables, then export tables and views from the same snapshot to ``<export_dir>/<name>``.

    Returns the output paths. Raises QualityError if the quality gate fails (including for a missing or corrupt clean
    table) and FileNotFoundError for an unknown name. Both leave any previous export intact; otherwise the named
    tables replace it.
    """
    snapshot = warehouse.snapshot()
    raise_on_failure(
        quality.compute_warehouse_gate_metrics(snapshot, as_of, thorough=True)
    )
    view_dfs = views.register_views(snapshot)
    tables = {
        name: view_dfs[name] if name in view_dfs else snapshot.read(name)
        for name in table_names
    }
    return export_tables(warehouse.spark, tables, export_dir)


def build_column_inventory(df: DataFrame) -> DataFrame:
    """Profile each column's data type, row count, non-null count and distinct count in a single scan."""
    dtypes = dict(df.dtypes)
    # Values are counted as strings, where -0.0 and 0.0 would differ. Adding zero normalizes negative zero.
    normalized = df.withColumns(
        {name: F.col(name) + 0.0 for name, dtype in dtypes.items() if dtype == "double"}
    )
    dtype_map = F.map_from_arrays(F.lit(list(dtypes)), F.lit(list(dtypes.values())))
    return summarize_columns(value_counts(normalized, df.columns), df.columns).select(
        "columna",
        dtype_map[F.col("columna")].alias("tipo"),
        F.col("n").alias("row_count"),
        "non_null",
        F.col("unicos").alias("distinct_values"),
    )


def warehouse_export(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    export_dir: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Publish the already staged tables, export the dimensions and views, and profile the exported files.

    If the quality gate fails, nothing is exported and an empty DataFrame is returned.
    """
    warehouse = Warehouse(spark, root)
    refresh.attempt_refresh(
        warehouse, data_dir, staging.get_staged_sources(data_dir), as_of
    )
    try:
        paths = export(
            warehouse, export_dir or make_scratch_path(spark, "export"), as_of
        )
    except QualityError as error:
        log.error("Nothing was exported. %s", error)
        return create_literal_df(spark, [], INVENTORY_SCHEMA)
    inventories = {
        name: build_column_inventory(spark.read.parquet(path))
        for name, path in paths.items()
    }
    return checkpoint_df(union_sources(inventories, "table_name"))
