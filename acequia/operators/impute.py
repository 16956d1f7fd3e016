"""Group-wise imputation of missing values.

Fill values are aggregated and joined back, so no group has to be processed by a single task. The input is
scanned more than once; checkpoint it if it is expensive. A row with a null key belongs to no group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acequia.functions.text import empty_to_null
from acequia.operators.aggregates import group_mode
from acequia.operators.cleaning import union_all
from acequia.operators.quantiles import compute_distribution, compute_lower_medians
from acequia.operators.skew import join_lookup
from acequia.runtime import checkpoint_df


def impute_mode(df: DataFrame, label_col: str, keys: Sequence[str]) -> DataFrame:
    """Replace null or empty strings with the group's mode, or with null if the group has no mode."""
    with_mode_df = join_lookup(
        df, group_mode(df, keys, label_col).withColumnRenamed("mode", "_mode"), keys
    )
    return with_mode_df.withColumn(
        label_col, F.coalesce(empty_to_null(label_col), "_mode")
    ).drop("_mode")


def impute_mode_or_default(
    df: DataFrame, label_col: str, keys: Sequence[str], default: str
) -> DataFrame:
    """Fill nulls with the group's mode, then replace remaining null or empty values with ``default``.

    Adds an ``origin`` column recording the source of each value: ``given``, ``mode`` or ``default``.
    """
    with_mode_df = join_lookup(
        df, group_mode(df, keys, label_col).withColumnRenamed("mode", "_mode"), keys
    )
    label_or_mode = empty_to_null(F.coalesce(label_col, "_mode"))
    origin = (
        F.when(label_or_mode.isNull(), "default")
        .when(F.col(label_col).isNull(), "mode")
        .otherwise("given")
    )
    return with_mode_df.withColumns(
        {"origin": origin, label_col: F.coalesce(label_or_mode, F.lit(default))}
    ).drop("_mode")


def compute_median_fills(
    df: DataFrame, value_col: str, levels: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the ``fill_value`` for each group with nulls, and the 0-based ``fill_level`` that supplied it.

    Grouping levels are tried in order, and each level's medians include values imputed by earlier levels. The
    input is scanned once; the levels are then evaluated on its value counts, where a group's nulls are one row.
    """
    keys = list(dict.fromkeys(key for level in levels for key in level))
    counts_df = checkpoint_df(
        df.groupBy(*keys, F.col(value_col).alias("value")).agg(
            F.count("*").alias("weight")
        )
    )
    observed_df = counts_df.dropna(subset=["value"])
    missing_df = counts_df.filter(F.isnull("value"))
    imputed_dfs = []
    for level_index, level in enumerate(levels):
        donors_df = observed_df
        if imputed_dfs:
            # Few groups still have nulls at this point, so compute medians only for those.
            donors_df = join_lookup(
                union_all([observed_df, *imputed_dfs]),
                missing_df.select(*level),
                level,
                "left_semi",
            )
        if imputed_dfs or set(level) != set(keys):
            donors_df = compute_distribution(donors_df, level, "value", "weight")
        medians_df = compute_lower_medians(donors_df, level).select(
            *level, F.col("median").alias("value")
        )
        joined_df = checkpoint_df(
            missing_df.drop("value").join(medians_df, list(level), "left")
        )
        imputed_dfs.append(
            joined_df.dropna(subset=["value"]).withColumn(
                "fill_level", F.lit(level_index)
            )
        )
        missing_df = joined_df.filter(F.isnull("value"))
    return union_all([*imputed_dfs, missing_df]).select(
        *keys, F.col("value").alias("fill_value"), "fill_level"
    )


def apply_fills(df: DataFrame, value_col: str, fills_df: DataFrame) -> DataFrame:
    """Fill nulls in ``value_col`` using the output of ``compute_median_fills``."""
    # A struct join key is null-safe, so a row whose finer key is null still gets a coarser level's median.
    join_key = F.struct(*fills_df.drop("fill_value", "fill_level").columns)
    keyed_df = df.withColumn("_group", F.when(F.isnull(value_col), join_key))
    joined_df = join_lookup(
        keyed_df,
        fills_df.select(join_key.alias("_group"), F.col("fill_value").alias("_fill")),
        ["_group"],
    )
    return joined_df.withColumn(value_col, F.coalesce(value_col, "_fill")).drop(
        "_group", "_fill"
    )


def impute_median(
    df: DataFrame, value_col: str, levels: Sequence[Sequence[str]]
) -> DataFrame:
    """Fill nulls in ``value_col`` with the lower median of the first grouping level that has one."""
    return apply_fills(df, value_col, compute_median_fills(df, value_col, levels))
