"""Export small report tables as human-readable CSV files."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from acequia.runtime import make_scratch_path, run_concurrently

log = logging.getLogger(__name__)


def write_report(
    report: DataFrame, path: str, order: Sequence[Column | str] = ()
) -> None:
    """Write a report to a new directory as a single CSV file with a header.

    Intended for summaries whose size does not grow with the data. Rows are sorted by ``order``, which defaults
    to the first two columns. Whitespace is preserved, and empty strings are quoted to distinguish them from null.
    """
    sorted_df = report.repartition(1).sortWithinPartitions(
        *(order or report.columns[:2])
    )
    sorted_df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_reports(
    reports: Mapping[str, DataFrame],
    output_dir: str | None,
    sort_orders: Mapping[str, Sequence[Column | str]] | None = None,
) -> str:
    """Write each report to ``<output_dir>/<name>`` and return ``output_dir``, by default a shared scratch path."""
    spark = next(iter(reports.values())).sparkSession
    output_dir = str(output_dir or make_scratch_path(spark, "reports"))
    write_tasks = [
        partial(
            write_report,
            report,
            f"{output_dir}/{name}",
            (sort_orders or {}).get(name, ()),
        )
        for name, report in reports.items()
    ]
    run_concurrently(spark, write_tasks)
    log.info("Wrote %s to %s", ", ".join(reports), output_dir)
    return output_dir
