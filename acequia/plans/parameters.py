"""The statistics of each water parameter in the staged readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acequia.functions.numbers import is_finite
from acequia.operators.correlation import correlate_series
from acequia.operators.outliers import sigma_clip, summarize_outliers
from acequia.operators.quantiles import compute_distribution, compute_group_median
from acequia.operators.sketches import estimate_quartiles
from acequia.schemas import GEO_COLUMNS
from acequia.sources.tables import read_table


def read_finite_readings(
    spark: SparkSession, data_dir: str, required_columns: list[str]
) -> DataFrame:
    """The staged readings that have a finite value and no null in the required columns."""
    staged_df = read_table(spark, data_dir, "fact_calidad_stage")
    return staged_df.dropna(subset=required_columns).filter(is_finite("valor"))


def _read_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_distribution(
        read_finite_readings(spark, data_dir, ["parametro"]), ["parametro"], "valor"
    )


def parameter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parameter's IQR fences and its outlier counts by IQR and by z-score."""
    summary = summarize_outliers(
        _read_value_distribution(spark, data_dir), ["parametro"]
    )
    return summary.select(
        "parametro", "n", "umbral_bajo", "umbral_alto", "outliers_iqr", "outliers_z"
    )


def parameter_usual_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parameter's range after iterative sigma clipping finds no more outliers."""
    return sigma_clip(_read_value_distribution(spark, data_dir), ["parametro"])


def parameter_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between parameters, using daily medians per municipality."""
    day_keys = [*GEO_COLUMNS, "fecha"]
    readings = read_finite_readings(spark, data_dir, [*day_keys, "parametro"])
    daily_medians = compute_group_median(readings, [*day_keys, "parametro"], "valor")
    correlations = correlate_series(daily_medians, day_keys, "parametro", "median")
    return correlations.withColumnsRenamed({"a": "parametro_a", "b": "parametro_b"})


def approx_parameter_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles per parameter and department in a single pass with bounded memory."""
    group_keys = ["parametro", "departamento"]
    return estimate_quartiles(
        read_finite_readings(spark, data_dir, group_keys), group_keys, "valor"
    )
