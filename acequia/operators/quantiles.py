"""Exact order statistics for groups of any size.

Spark's exact percentile holds all values of a group in one task's memory. These operators work on a
*distribution* instead: the key columns, each distinct ``value`` and its row count as ``weight``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.functions.text import column
from acequia.operators.skew import add_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def compute_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: Column | str,
    weight_col: str | None = None,
) -> DataFrame:
    """Count the rows (or sum ``weight_col``) for each non-null value in each group."""
    total_weight = F.sum(weight_col) if weight_col else F.count("*")
    non_null_df = df.withColumn("value", column(value_col)).filter(
        F.col("value").isNotNull()
    )
    return non_null_df.groupBy(*keys, "value").agg(total_weight.alias("weight"))


def _value_at_rank(rank: Column) -> Column:
    """Return an aggregate expression for the value at a zero-based rank among the group's sorted rows."""
    return F.max(F.when(F.col("weight_before") <= rank, F.col("value")))


def _interpolate_quantile(quantile: float) -> Column:
    rank = (F.col("weight_total") - 1) * quantile
    lower = _value_at_rank(F.floor(rank))
    upper = _value_at_rank(F.ceil(rank))
    return lower + (upper - lower) * (F.max(rank) % 1)


def compute_lower_medians(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``median`` per group of a distribution, using the lower middle value when n is even."""
    cumulative_df = add_running_totals(values, keys, "value", ["weight"])
    median = _value_at_rank((F.col("weight_total") - 1) / 2)
    return cumulative_df.groupBy(*keys).agg(
        F.sum("weight").alias("n"), median.alias("median")
    )


def compute_group_median(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Apply ``compute_lower_medians`` to a column. Groups with only null values are omitted."""
    return compute_lower_medians(compute_distribution(df, keys, value_col), keys)


def describe_distribution(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return n, mean, sample and population standard deviation, min, max and quartiles per group of a distribution.

    Quartiles are linearly interpolated. Variance is computed around the mean, so large offsets cause no precision loss.
    """
    weighted_df = values.withColumn("mass", F.col("value") * F.col("weight"))
    cumulative_df = add_running_totals(weighted_df, keys, "value", ["weight", "mass"])
    n = F.sum("weight")
    mean = F.col("mass_total") / F.col("weight_total")
    is_constant = F.min("value") == F.max("value")
    sum_squares = F.when(is_constant, 0.0).otherwise(
        F.sum(F.col("weight") * F.pow(F.col("value") - mean, 2))
    )
    return cumulative_df.groupBy(*keys).agg(
        n.alias("n"),
        F.when(is_constant, F.min("value")).otherwise(F.max(mean)).alias("mean"),
        F.sqrt(F.try_divide(sum_squares, n - 1)).alias("std"),
        F.sqrt(sum_squares / n).alias("population_std"),
        F.min("value").alias("minimum"),
        *[
            _interpolate_quantile(quantile).alias(name)
            for name, quantile in QUARTILES.items()
        ],
        F.max("value").alias("maximum"),
    )
