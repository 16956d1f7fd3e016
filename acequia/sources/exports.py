"""Export tables as plain Parquet directories, for tools that cannot read the warehouse's commits.

All tables are staged under ``_drafts`` first, and only then renamed into place. The directories they replace are
kept under ``_previous``; nothing is deleted. Where directory renames are atomic, as on HDFS or a local file system,
readers never see a partial table. On an object store, export to a new directory each time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from acequia.runtime import run_concurrently
from acequia.sources import files

# Marker file that distinguishes an export from an unrelated directory of the same name. Parquet readers skip it.
EXPORT_MARKER = "_EXPORTED"


def _write_staged_export(table: DataFrame, path: str, export_id: str) -> None:
    table.write.parquet(path)
    files.write_text_atomic(table.sparkSession, f"{path}/{EXPORT_MARKER}", export_id)


def _rename_with_rollback(
    spark: SparkSession, renames: Iterable[tuple[str, str]]
) -> None:
    """Rename directories in order, rolling back the completed renames if one fails."""
    with ExitStack() as rollback:
        for source_path, target_path in renames:
            files.move(spark, source_path, target_path)
            rollback.callback(files.move, spark, target_path, source_path)
        rollback.pop_all()


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, str]:
    """Write each table to ``<output_dir>/<name>``, replacing any previous export of it, and return the paths.

    If any write fails, the previous export is left intact. Raises FileExistsError if a target path exists and
    is not an exported table.
    """
    output_dir, export_id = (
        str(output_dir).rstrip("/"),
        f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}",
    )
    paths = {name: f"{output_dir}/{name}" for name in tables}
    existing_tables = [name for name in tables if files.exists(spark, paths[name])]
    for name in existing_tables:
        if not files.exists(spark, f"{paths[name]}/{EXPORT_MARKER}"):
            raise FileExistsError(paths[name])

    staging_paths = {
        name: f"{output_dir}/_drafts/{export_id}-{name}" for name in tables
    }
    run_concurrently(
        spark,
        [
            partial(_write_staged_export, table, staging_paths[name], export_id)
            for name, table in tables.items()
        ],
    )
    renames = []
    for name in tables:
        if name in existing_tables:
            renames.append((paths[name], f"{output_dir}/_previous/{export_id}/{name}"))
        renames.append((staging_paths[name], paths[name]))
    _rename_with_rollback(spark, renames)
    return paths
