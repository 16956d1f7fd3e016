"""Approximate profiling in fixed memory, for tables where exact profiling is too expensive to run daily."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.functions.text import column
from acequia.operators.aggregates import build_aggregate_report
from acequia.operators.quantiles import QUARTILES

# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def distinct_sketch(name: str) -> Column:
    """Return an aggregate expression for a mergeable HyperLogLog sketch of a column's non-null values."""
    # Hash the values first, because the sketch would ignore empty strings.
    return F.hll_sketch_agg(
        F.when(column(name).isNotNull(), F.xxhash64(column(name))), SKETCH_BITS
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``non_null`` count and its ``distinct_estimate``."""
    report_rows = [
        {
            "columna": name,
            "non_null": F.count(column(name)),
            "distinct_estimate": F.hll_sketch_estimate(distinct_sketch(name)),
        }
        for name in columns
    ]
    return build_aggregate_report(df, report_rows)


def estimate_quartiles(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Return each group's ``n`` and approximate quartiles: observed values within ``rank_error`` of the exact ranks."""
    estimates = F.percentile_approx(
        value_col, list(QUARTILES.values()), math.ceil(1 / rank_error)
    )
    quartiles = [estimates[index].alias(name) for index, name in enumerate(QUARTILES)]
    return df.groupBy(*keys).agg(F.count(value_col).alias("n"), *quartiles)


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], null_label: str, support: float = 0.01
) -> DataFrame:
    """Return each column's values with a relative frequency of at least ``support``, and none below half of that."""
    # Tracking this many items keeps the sketch's error below one eighth of the support.
    max_items_tracked = math.ceil(32 / support)
    top_k = math.ceil(2 / support)
    column_sketches = []
    for name in columns:
        string_value = F.coalesce(column(name).cast("string"), F.lit(null_label))
        items = F.call_function(
            "approx_top_k", string_value, F.lit(top_k), F.lit(max_items_tracked)
        )
        column_sketches.append(
            F.struct(F.lit(name).alias("columna"), items.alias("items"))
        )
    sketches_df = df.agg(
        F.count("*").alias("total"), F.array(*column_sketches).alias("lines")
    ).select("total", F.inline("lines"))
    items = sketches_df.select(
        "total", "columna", F.inline("items").alias("category", "count_estimate")
    )
    return items.filter(
        F.col("count_estimate") >= 0.75 * support * F.col("total")
    ).drop("total")
