"""Shared model utilities for reproducible training input and metrics reporting."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from acequia.runtime import checkpoint_df
from acequia.sources.reports import write_reports

log = logging.getLogger(__name__)

MIN_TASKS = 8
ROWS_PER_TASK = 100_000


def repartition_deterministically(df: DataFrame) -> tuple[DataFrame, int]:
    """Repartition and sort distinct input rows by content alone, and return them with the row count.

    A seed alone does not make training reproducible: Spark generates random numbers per partition.
    """
    df = checkpoint_df(df)
    row_count = df.count()
    repartitioned_df = df.repartition(
        max(MIN_TASKS, row_count // ROWS_PER_TASK), *df.columns
    )
    return repartitioned_df.sortWithinPartitions(*df.columns), row_count


def report_metrics(name: str, metrics_df: DataFrame, report_dir: str | None) -> None:
    """Log a small DataFrame of model metrics, and export it as CSV if ``report_dir`` is set."""
    metrics_df = checkpoint_df(metrics_df)
    for row in metrics_df.collect():
        log.info("%s: %s", name, row.asDict())
    if report_dir:
        write_reports({name: metrics_df}, report_dir)
