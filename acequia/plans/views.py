"""Temporary views that analysts query with Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acequia.operators.aggregates import median_and_mode
from acequia.schemas import DAILY_KEY, GEO_COLUMNS
from acequia.sources.warehouse import Snapshot


def _register_view(name: str, df: DataFrame) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def publish_provider_preview(providers: DataFrame) -> DataFrame:
    """Register ``v_clean_preview``: providers without their contact columns."""
    preview_columns = [
        "provider_id",
        "nombre",
        *GEO_COLUMNS,
        "clasificacion",
        "servicio",
        "estado",
    ]
    return _register_view("v_clean_preview", providers.select(*preview_columns))


def publish_sample_preview(samples: DataFrame) -> DataFrame:
    """Register ``v_clean_calidad_preview``: samples without their monitoring point and coordinates."""
    return _register_view(
        "v_clean_calidad_preview", samples.select(*DAILY_KEY, "valor", "unidad")
    )


def aggregate_daily_quality(samples: DataFrame) -> DataFrame:
    """Compute the median reading and most frequent unit per municipality, day and parameter."""
    daily_df = median_and_mode(samples, DAILY_KEY, "valor", "unidad")
    metric_columns = F.col("median").alias("valor_mediana"), F.col("mode").alias(
        "unidad_moda"
    )
    return daily_df.select(*DAILY_KEY, *metric_columns)


def publish_daily_quality(samples: DataFrame) -> DataFrame:
    """Register ``v_clean_calidad_agg``: the result of ``aggregate_daily_quality`` on the samples."""
    return _register_view("v_clean_calidad_agg", aggregate_daily_quality(samples))


def register_views(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Register temporary views over the clean tables present in the snapshot, and return them by name."""
    view_specs = {
        "v_clean_preview": (publish_provider_preview, "clean_staging"),
        "v_clean_calidad_preview": (publish_sample_preview, "clean_calidad"),
        "v_clean_calidad_agg": (publish_daily_quality, "clean_calidad"),
    }
    return {
        name: publish(snapshot.read(table))
        for name, (publish, table) in view_specs.items()
        if table in snapshot.tables
    }
