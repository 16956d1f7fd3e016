"""Grouped aggregations: modes, frequency ranks and distinct counts. Ties resolve to the smallest value."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acequia.functions.text import empty_to_null
from acequia.operators.cleaning import union_all
from acequia.operators.quantiles import compute_group_median
from acequia.operators.sieve import split_duplicate_candidates
from acequia.operators.skew import key_hash, add_running_totals, split_crowded
from acequia.runtime import checkpoint_df


def build_aggregate_report(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str | bool]]
) -> DataFrame:
    """Build a report with one row per spec in a single scan. Each spec maps column names to aggregates or literals."""
    row_structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in spec.items()])
        for spec in row_specs
    ]
    return df.agg(F.array(*row_structs).alias("lines")).select(F.inline("lines"))


def count_label_frequencies(
    df: DataFrame, keys: Sequence[str], label_col: str
) -> DataFrame:
    """Return the ``row_count`` of each label per group, excluding null and empty labels."""
    return (
        df.filter(F.col(label_col) != "")
        .groupBy(*keys, label_col)
        .agg(F.count("*").alias("row_count"))
    )


def frequency_sort_key(label_col: Column | str, count_col: str = "row_count") -> Column:
    """Return a sort key that orders by descending frequency, then by label."""
    return F.struct(-F.col(count_col), label_col)


def group_mode(df: DataFrame, keys: Sequence[str], label_col: str) -> DataFrame:
    """Return each group's most frequent non-empty label as ``mode``. Groups without one are omitted."""
    counts_df = count_label_frequencies(df, keys, label_col)
    return counts_df.groupBy(*keys).agg(
        F.min_by(label_col, frequency_sort_key(label_col)).alias("mode")
    )


def rank_by_frequency(df: DataFrame, keys: Sequence[str], label_col: str) -> DataFrame:
    """Return each group's non-empty labels with their ``row_count``, ``share`` and 1-based ``ranking``."""
    counts_df = count_label_frequencies(df, keys, label_col).withColumns(
        {"place": frequency_sort_key(label_col), "labels": F.lit(1)}
    )
    return add_running_totals(counts_df, keys, "place", ["row_count", "labels"]).select(
        *keys,
        label_col,
        "row_count",
        (F.col("row_count") / F.col("row_count_total")).alias("share"),
        (F.col("labels_before") + 1).cast("int").alias("ranking"),
    )


def median_and_mode(
    df: DataFrame, keys: Sequence[str], value_col: str, label_col: str
) -> DataFrame:
    """Compute each group's ``row_count``, lower ``median`` of ``value_col`` and ``mode`` of ``label_col``.

    Optimized for many small groups, which need one shuffle. Skewed groups are aggregated from value counts
    instead, and single-row groups skip aggregation.
    """
    projected_df = df.select(
        *keys, value_col, empty_to_null(label_col).alias(label_col)
    )
    regular_df, skewed_df = split_crowded(projected_df, keys)
    unique_df, regular_df = split_duplicate_candidates(regular_df, keys)
    single_row_exprs = (
        F.lit(1).cast("bigint").alias("row_count"),
        F.col(value_col).alias("median"),
        F.col(label_col).alias("mode"),
    )

    value_window = Window.partitionBy("_hash", *keys).orderBy(
        F.col(value_col).asc_nulls_last()
    )
    non_null_count = F.count(value_col).over(
        value_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    summary_df = (
        regular_df.withColumn("_hash", key_hash(keys))
        .withColumn(
            "_middle", F.row_number().over(value_window) == F.ceil(non_null_count / 2)
        )
        .withColumn(
            "_votes",
            F.count(label_col).over(Window.partitionBy("_hash", *keys, label_col)),
        )
        .groupBy("_hash", *keys)
        .agg(
            F.count("*").alias("row_count"),
            F.max(F.when(F.col("_middle"), F.col(value_col))).alias("median"),
            F.min_by(label_col, frequency_sort_key(label_col, "_votes")).alias("mode"),
        )
        .drop("_hash")
        .unionByName(unique_df.select(*keys, *single_row_exprs))
    )
    if skewed_df is None:
        return summary_df

    skewed_df = checkpoint_df(skewed_df)
    counts_df = skewed_df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    skewed_stats_df = union_all(
        [
            counts_df,
            compute_group_median(skewed_df, keys, value_col),
            group_mode(skewed_df, keys, label_col),
        ]
    )
    agg_exprs = [F.max(name).alias(name) for name in ("row_count", "median", "mode")]
    return summary_df.unionByName(skewed_stats_df.groupBy(*keys).agg(*agg_exprs))


def count_distinct_filtered(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    conditions: Mapping[str, Column],
    materialized: bool = False,
) -> DataFrame:
    """Count, per group and condition, the distinct identifiers with at least one matching row.

    Flagging each identifier first avoids the row expansion that each COUNT(DISTINCT) would add. A ``materialized``
    input is scanned several times so that identifiers with a single row can skip the shuffle.
    """
    flag_exprs = [
        F.bool_or(condition).alias(name) for name, condition in conditions.items()
    ]
    non_null_df = df.dropna(subset=[id_col])
    unique_df, candidates_df = (
        split_duplicate_candidates(non_null_df, [*keys, id_col])
        if materialized
        else (non_null_df.limit(0), non_null_df)
    )
    flagged_df = candidates_df.groupBy(*keys, id_col).agg(*flag_exprs)
    flagged_df = flagged_df.union(unique_df.select(*keys, id_col, *conditions.values()))
    return flagged_df.groupBy(*keys).agg(
        *[F.count_if(name).alias(name) for name in conditions]
    )


def join_summaries(
    base_df: DataFrame,
    other_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    defaults: Mapping[str, int | str],
    how: str = "left",
) -> DataFrame:
    """Join DataFrames that have one row per key, filling nulls from ``defaults``."""
    for other_df in other_dfs:
        base_df = base_df.join(other_df, list(keys), how)
    return base_df.fillna(dict(defaults))
