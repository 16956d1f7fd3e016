"""Clustering of municipalities by water quality profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.models.training import repartition_deterministically, report_metrics
from acequia.operators.quantiles import compute_group_median
from acequia.plans.parameters import read_finite_readings
from acequia.runtime import compute_scalar
from acequia.schemas import GEO_COLUMNS

SEGMENT_FEATURES = {
    "PH": "ph",
    "TURBIDEZ": "turbidez",
    "CONDUCTIVIDAD": "conductividad",
}


def assign_segments(
    df: DataFrame, feature_cols: Sequence[str], num_segments: int, seed: int = 42
) -> DataFrame:
    """Add ``segment`` using k-means on standardized features, numbering clusters by their centroid's first feature."""
    training_df, row_count = repartition_deterministically(df)
    if not row_count:
        return training_df.withColumn("segment", F.lit(0))
    stat_exprs = [
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in feature_cols
    ]
    feature_stats = zip(
        feature_cols, compute_scalar(training_df, F.struct(*stat_exprs))
    )
    scaled_features = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in feature_stats
    ]
    training_df = training_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(training_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions_df = model.transform(training_df)
    return predictions_df.select(
        *df.columns, F.get(segment_ids, "prediction").alias("segment")
    )


def municipality_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: int = 5,
    report_dir: str | None = None,
) -> DataFrame:
    """Cluster municipalities by median pH, turbidity and conductivity, and report each segment's size and means."""
    readings_df = read_finite_readings(spark, data_dir, GEO_COLUMNS).filter(
        F.col("parametro").isin(*SEGMENT_FEATURES)
    )
    medians_df = compute_group_median(readings_df, [*GEO_COLUMNS, "parametro"], "valor")
    feature_exprs = [
        F.max(F.when(F.col("parametro") == key, F.col("median"))).alias(name)
        for key, name in SEGMENT_FEATURES.items()
    ]
    segments_df = assign_segments(
        medians_df.groupBy(*GEO_COLUMNS).agg(*feature_exprs).dropna(),
        [*SEGMENT_FEATURES.values()],
        segments,
    )
    mean_exprs = [F.avg(name).alias(name) for name in SEGMENT_FEATURES.values()]
    report_metrics(
        "segments",
        segments_df.groupBy("segment").agg(
            F.count("*").alias("municipalities"), *mean_exprs
        ),
        report_dir,
    )
    return segments_df
