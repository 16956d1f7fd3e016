"""Data quality checks and a quality gate that raises if any blocking check fails.

A report has one row per check: ``metric``, ``value``, ``blocking`` and ``passed``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.functions.text import any_of
from acequia.operators.aggregates import build_aggregate_report
from acequia.operators.cleaning import union_all
from acequia.operators.loads import find_orphan_keys
from acequia.operators.sieve import split_duplicate_candidates
from acequia.runtime import checkpoint_df


class QualityError(Exception):
    """Raised when blocking checks fail. ``failures`` maps each failed metric to its value."""

    def __init__(self, failures: Mapping[str, int]):
        self.failures = dict(sorted(failures.items()))
        super().__init__(
            "Checks failed: "
            + ", ".join(f"{k} = {v}" for k, v in self.failures.items())
        )


class ForeignKeyError(QualityError):
    """Raised when rows reference a parent key that does not exist."""


@dataclass(frozen=True)
class RowCheck:
    """Counts the rows for which ``faulty`` is true."""

    metric: str
    faulty: Column
    blocking: bool = True


@dataclass(frozen=True)
class UniqueKeyCheck:
    """Counts the keys that have more than one row. Nulls compare as equal."""

    metric: str
    keys: Sequence[str]
    blocking: bool = True


Check = RowCheck | UniqueKeyCheck
CheckedTables = Mapping[str, tuple[DataFrame, Sequence[Check]]]


def null_key_check(metric: str, keys: Sequence[str]) -> RowCheck:
    """Build a check for rows with a null in any key column."""
    return RowCheck(metric, any_of(F.col(key).isNull() for key in keys))


def date_range_check(
    metric: str, date_col: str, start_date: date, end_date: date | Column
) -> RowCheck:
    """Build a check for rows dated before ``start_date`` or after ``end_date``."""
    return RowCheck(metric, ~F.col(date_col).between(start_date, end_date))


def paired_null_check(metric: str, left_col: str, right_col: str) -> RowCheck:
    """Build a check for rows where exactly one of two columns is null."""
    return RowCheck(metric, F.col(left_col).isNull() != F.col(right_col).isNull())


def bounding_box_check(
    metric: str, bounding_box: Mapping[str, tuple[float, float]]
) -> RowCheck:
    """Build a check for rows with a coordinate outside the bounding box."""
    return RowCheck(
        metric,
        any_of(~F.col(name).between(*bounds) for name, bounds in bounding_box.items()),
    )


def _build_report_row(metric: str, value: Column, blocking: bool = True) -> dict:
    return {
        "metric": metric,
        "value": value,
        "blocking": blocking,
        "passed": value == 0 if blocking else True,
    }


def check_rows(
    table_name: str, df: DataFrame, checks: Sequence[RowCheck] = ()
) -> DataFrame:
    """Run row checks in a single scan, adding a ``rows_<table_name>`` check that fails on an empty table."""
    row_count_spec = _build_report_row(f"rows_{table_name}", F.count("*")) | {
        "passed": F.count("*") > 0
    }
    check_specs = [
        _build_report_row(check.metric, F.count_if(check.faulty), check.blocking)
        for check in checks
    ]
    return build_aggregate_report(df, [row_count_spec, *check_specs])


def check_keys(df: DataFrame, *checks: UniqueKeyCheck) -> DataFrame:
    """Run unique key checks. Only duplicate candidates are shuffled; the input is scanned more than once."""
    reports = []
    for check in checks:
        _, candidates_df = split_duplicate_candidates(df, check.keys)
        counts_df = candidates_df.groupBy(*check.keys).agg(
            F.count("*").alias("_copies")
        )
        reports.append(
            build_aggregate_report(
                counts_df,
                [
                    _build_report_row(
                        check.metric, F.count_if(F.col("_copies") > 1), check.blocking
                    )
                ],
            )
        )
    return union_all(reports)


def check_foreign_key(
    metric: str, child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Report the number of child rows whose key is missing from the parent."""
    orphan_count = F.coalesce(F.sum("orphan_rows"), F.lit(0))
    return build_aggregate_report(
        find_orphan_keys(child_df, parent_df, keys),
        [_build_report_row(metric, orphan_count)],
    )


def run_quality_checks(tables: CheckedTables) -> DataFrame:
    """Run each table's checks. If any table is empty, report only row counts and skip the key check shuffles."""
    row_reports = [
        check_rows(name, df, [check for check in checks if isinstance(check, RowCheck)])
        for name, (df, checks) in tables.items()
    ]
    is_row_count = F.col("metric").isin([f"rows_{name}" for name in tables])
    row_report_df = checkpoint_df(union_all(row_reports))
    if row_report_df.filter(is_row_count & ~F.col("passed")).collect():
        return row_report_df.filter(is_row_count)
    key_reports = [
        check_keys(df, *key_checks)
        for df, checks in tables.values()
        if (
            key_checks := [
                check for check in checks if isinstance(check, UniqueKeyCheck)
            ]
        )
    ]
    return checkpoint_df(union_all([row_report_df, *key_reports]))


def raise_on_failure(
    report_df: DataFrame, error_cls: type[QualityError] = QualityError
) -> None:
    """Raise a single error listing every failed check in the report, if there are any."""
    if failures := report_df.filter("not passed").select("metric", "value").collect():
        raise error_cls(dict(failures))
