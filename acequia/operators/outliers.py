"""Outlier detection, box plot statistics and histograms for a distribution (see ``acequia.operators.quantiles``)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from acequia.functions.numbers import is_finite
from acequia.functions.ranges import LIMIT_TOLERANCE, is_out_of_range
from acequia.operators.cleaning import union_all
from acequia.operators.quantiles import describe_distribution
from acequia.operators.skew import join_lookup
from acequia.runtime import materialize, checkpoint_df

MAX_RUNS = 100_000
CLIP_RESULT_SCHEMA = "kept bigint, rounds int, range_low double, range_high double, mean double, size bigint, done boolean"


def _sum_weight_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def summarize_outliers(
    values: DataFrame,
    keys: Sequence[str],
    iqr_factor: float = 1.5,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Extend ``describe_distribution`` with IQR fences, whiskers, and outlier counts by IQR and by z-score."""
    values = checkpoint_df(values)
    iqr_margin = iqr_factor * (F.col("q3") - F.col("q1"))
    fences = {
        "umbral_bajo": F.col("q1") - iqr_margin,
        "umbral_alto": F.col("q3") + iqr_margin,
    }
    stats_df = describe_distribution(values, keys).withColumns(fences)

    value = F.col("value")
    mean = F.col("mean")
    z_margin = z_threshold * F.col("population_std")
    is_iqr_outlier = is_out_of_range(value, F.col("umbral_bajo"), F.col("umbral_alto"))
    is_z_outlier = (
        (z_margin > 0)
        & is_finite(z_margin)
        & is_out_of_range(value, mean - z_margin, mean + z_margin)
    )
    return (
        join_lookup(values, stats_df, keys, "inner")
        .groupBy(*keys)
        .agg(
            *[F.first(name).alias(name) for name in stats_df.drop(*keys).columns],
            F.min(F.when(~is_iqr_outlier, value)).alias("whisker_low"),
            F.max(F.when(~is_iqr_outlier, value)).alias("whisker_high"),
            _sum_weight_where(is_iqr_outlier).alias("outliers_iqr"),
            _sum_weight_where(is_z_outlier).alias("outliers_z"),
        )
    )


def compute_histogram(
    values: DataFrame, keys: Sequence[str], bins: int = 30
) -> DataFrame:
    """Count each group's rows in ``bins`` equal-width bins between its minimum and maximum, including empty bins."""
    values = checkpoint_df(values)
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bounds = [
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    ]
    bounds_df = checkpoint_df(values.groupBy(*keys).agg(*bounds))

    low = F.col("low")
    width = F.col("high") - F.col("low")
    bin_index = (
        F.least(
            F.floor(F.try_divide(bins * (F.col("value") - low), width)), F.lit(bins - 1)
        )
        + 1
    )
    binned_df = (
        join_lookup(values, bounds_df, keys, "inner")
        .withColumn("bin", bin_index.cast("int"))
        .drop("value")
    )
    empty_bins_df = bounds_df.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
        F.lit(0).alias("weight"),
    )
    counts_df = (
        binned_df.unionByName(empty_bins_df)
        .groupBy(*keys, "low", "high", "bin")
        .agg(F.sum("weight").alias("row_count"))
    )
    return counts_df.select(
        *keys,
        "bin",
        (low + (F.col("bin") - 1) * width / bins).alias("bin_low"),
        (low + F.col("bin") * width / bins).alias("bin_high"),
        "row_count",
    )


def _sigma_clip_buckets(buckets_pdf: pd.DataFrame, z_threshold: float) -> dict:
    """Drop one group's outlier buckets until none remain, or until a clipping bound falls inside a bucket."""
    low, high, weight, bucket_mean, sum_squares, size = (
        buckets_pdf[name].to_numpy()
        for name in ("low", "high", "weight", "centre", "squares", "size")
    )
    mask = np.ones(len(buckets_pdf), bool)
    rounds = buckets_pdf["rounds"].iat[0]
    while True:
        with np.errstate(over="ignore", invalid="ignore"):
            inlier_count = weight[mask].sum()
            mean = (weight * bucket_mean)[mask].sum() / inlier_count
            z_margin = z_threshold * np.sqrt(
                (sum_squares + weight * (bucket_mean - mean) ** 2)[mask].sum()
                / inlier_count
            )
            lower_bound = mean - z_margin - LIMIT_TOLERANCE * abs(mean - z_margin)
            upper_bound = mean + z_margin + LIMIT_TOLERANCE * abs(mean + z_margin)
        range_low = low[mask].min()
        range_high = high[mask].max()
        converged = not 0 < z_margin < np.inf or (
            lower_bound <= range_low and range_high <= upper_bound
        )
        if not converged:
            rounds += 1
            mask &= (high >= lower_bound) & (low <= upper_bound)
            range_low = max(range_low, lower_bound)
            range_high = min(range_high, upper_bound)
        if converged or low[mask].min() < lower_bound or high[mask].max() > upper_bound:
            range_stats = {
                "range_low": range_low,
                "range_high": range_high,
                "size": size[mask].sum(),
            }
            return {
                "kept": inlier_count,
                "rounds": rounds,
                "mean": mean,
                "done": converged,
                **range_stats,
            }


def _bucket_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group's in-range values into at most ``MAX_RUNS`` buckets, one per value if they fit."""
    value = F.col("value")
    weight = F.col("weight")
    range_low = F.col("range_low")
    bucket_width = F.col("range_high") / MAX_RUNS - range_low / MAX_RUNS
    bucket_start = (
        range_low
        + F.floor(F.try_divide(value - range_low, bucket_width)) * bucket_width
    )
    anchor = F.coalesce(F.when(F.col("size") > MAX_RUNS, bucket_start), value)
    offset = value - F.col("anchor")
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    in_range_df = values.where(
        value.between(range_low, F.col("range_high"))
    ).withColumn("anchor", anchor)
    return in_range_df.groupBy(*keys, "n", "rounds", "anchor").agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.count("*").alias("size"),
        F.sum(weight).alias("weight"),
        (F.col("anchor") + mean_offset).alias("centre"),
        (
            F.sum(weight * offset * offset) - F.sum(weight) * mean_offset * mean_offset
        ).alias("squares"),
    )


def sigma_clip(
    values: DataFrame, keys: Sequence[str], z_threshold: float = 3.0
) -> DataFrame:
    """Drop values more than ``z_threshold`` standard deviations from their group's mean, iterating to convergence.

    Returns ``n``, ``kept``, ``rounds``, ``range_low``, ``range_high`` and ``mean``. The remaining values always form
    a contiguous range, so a task can iterate on a bounded number of buckets. Most groups converge in one pass; if a
    clipping bound falls inside a bucket, the group is bucketed again within its new range.
    """
    values = checkpoint_df(values)
    passthrough_cols = [*keys, "n"]
    pending_ranges_df = values.groupBy(*keys).agg(
        F.sum("weight").alias("n"),
        F.lit(0).alias("rounds"),
        F.min("value").alias("range_low"),
        F.max("value").alias("range_high"),
        F.count("*").alias("size"),
    )
    schema = StructType(
        [
            *pending_ranges_df.select(*passthrough_cols).schema,
            *StructType.fromDDL(CLIP_RESULT_SCHEMA),
        ]
    )

    def clip_group(buckets_pdf: pd.DataFrame) -> pd.DataFrame:
        return (
            buckets_pdf[passthrough_cols]
            .head(1)
            .assign(**_sigma_clip_buckets(buckets_pdf.sort_values("low"), z_threshold))
        )

    converged_dfs = []
    while True:
        buckets_df = _bucket_values(
            join_lookup(values, pending_ranges_df, keys, "inner"), keys
        )
        clipped_df = checkpoint_df(
            buckets_df.groupBy(*keys).applyInPandas(clip_group, schema)
        )
        converged_dfs.append(clipped_df.where("done").drop("size", "done"))
        if clipped_df.where("not done").isEmpty():
            return union_all(converged_dfs)
        pending_ranges_df = materialize(
            clipped_df.where("not done").select(*pending_ranges_df.columns), "ranges"
        )
