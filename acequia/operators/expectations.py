"""DataFrame validation against an expectation suite declared in JSON."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _expect_row_count_between(
    min_value: int = 0, max_value: int | None = None
) -> tuple[str, Column, Column]:
    row_count = F.count("*")
    in_range = (
        row_count >= min_value
        if max_value is None
        else row_count.between(min_value, max_value)
    )
    return "has_rows", F.lit(None).cast("bigint"), in_range


def _expect_not_null(column: str) -> tuple[str, Column, Column]:
    null_count = F.count_if(F.col(column).isNull())
    return f"{column}_not_null", null_count, null_count == 0


# Each function returns the expectation's default name, unexpected row count and success condition.
EXPECTATION_TYPES = {
    "expect_table_row_count_to_be_between": _expect_row_count_between,
    "expect_column_values_to_not_be_null": _expect_not_null,
}


def parse_suite(suite_json: str) -> list[dict[str, Any]]:
    """Parse a JSON suite into expectations, each with ``expectation_type``, ``kwargs`` and an optional ``name``."""
    suite = json.loads(suite_json)["expectations"]
    if (
        unknown_types := {expectation["expectation_type"] for expectation in suite}
        - EXPECTATION_TYPES.keys()
    ):
        raise ValueError(
            f"Unknown expectation types: {', '.join(sorted(unknown_types))}"
        )
    return suite


def validate(df: DataFrame, suite: Sequence[Mapping[str, Any]]) -> DataFrame:
    """Evaluate a suite in a single scan, returning one row per expectation with its result and the suite's result."""
    results = []
    for expectation in suite:
        default_name, unexpected_count, success = EXPECTATION_TYPES[
            expectation["expectation_type"]
        ](**expectation.get("kwargs", {}))
        results.append(
            F.struct(
                F.lit(expectation.get("name", default_name)).alias("expectation"),
                F.count("*").alias("row_count"),
                unexpected_count.alias("unexpected_count"),
                success.alias("success"),
            )
        )
    summary_df = df.agg(F.array(*results).alias("outcomes"))
    return summary_df.select(
        F.inline("outcomes"), F.array_min("outcomes.success").alias("suite_success")
    )
