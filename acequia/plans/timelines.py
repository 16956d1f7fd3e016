"""Service status history.

Reports are deduplicated to one per day before the timeline windows are applied, so window partition size is
bounded by the number of days, regardless of how many rows a provider or municipality has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acequia.operators.cleaning import union_all
from acequia.operators.dedupe import keep_first
from acequia.plans import facts
from acequia.schemas import GEO_COLUMNS, SERVICE_FACT_KEY
from acequia.sources.tables import read_table


def deduplicate_daily_status(reports_df: DataFrame) -> DataFrame:
    """Keep the earliest loaded non-null status per provider, service and day, breaking ties alphabetically."""
    return keep_first(
        reports_df.dropna(subset=["estado"]), SERVICE_FACT_KEY, ["load_date", "estado"]
    )


def get_latest_provider_locations(provider_stage_df: DataFrame) -> DataFrame:
    """Return each provider's location from its latest staged version."""
    versions_df = facts.prepare_provider_versions(provider_stage_df).select(
        "provider_id", *GEO_COLUMNS, "load_date"
    )
    return keep_first(versions_df, ["provider_id"], [-F.unix_date("load_date")]).drop(
        "load_date"
    )


def service_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build intervals of unchanged status per provider and service. Days without a report do not end an interval."""
    service_keys = ["provider_id", "servicio"]
    daily_status_df = deduplicate_daily_status(
        facts.prepare_service_reports(
            read_table(spark, data_dir, "fact_servicio_stage")
        )
    )
    date_window = Window.partitionBy(*service_keys).orderBy("fecha")
    flagged_df = daily_status_df.withColumn(
        "changed", ~F.lag("estado").over(date_window).eqNullSafe(F.col("estado"))
    )
    numbered_df = flagged_df.withColumn(
        "spell", F.count_if("changed").over(date_window)
    )
    intervals_df = numbered_df.groupBy(*service_keys, "spell", "estado").agg(
        F.min("fecha").alias("valid_from"),
        F.max("fecha").alias("last_report"),
        F.count("*").alias("reports"),
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(*service_keys).orderBy("spell")
    )
    return intervals_df.select(
        *service_keys,
        "valid_from",
        valid_to.alias("valid_to"),
        "last_report",
        "estado",
        "reports",
    )


def service_status_at_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each municipality's water providers by status as of each sampling date.

    This is an as-of join that avoids pairing every provider with every date: each status change becomes a +1 or
    -1 delta to its municipality's counts, and a running sum over deltas and sampling dates gives the counts.
    """
    reports_df = read_table(spark, data_dir, "fact_servicio_stage").filter(
        F.col("servicio") == "ACUEDUCTO"
    )
    daily_status_df = deduplicate_daily_status(
        facts.prepare_service_reports(reports_df.dropna(subset=["fecha"]))
    )
    previous_status = F.lag("estado").over(
        Window.partitionBy("provider_id").orderBy("fecha")
    )
    changes_df = daily_status_df.withColumn("was", previous_status).filter(
        ~F.col("was").eqNullSafe(F.col("estado"))
    )
    delta_exprs = {"providers_known": F.isnull("was").cast("int")} | {
        name: (F.col("estado") == status).cast("int")
        - F.col("was").eqNullSafe(status).cast("int")
        for name, status in {
            "operating": "OPERATIVA",
            "suspended": "SUSPENDIDA",
        }.items()
    }
    locations_df = get_latest_provider_locations(
        read_table(spark, data_dir, "dim_prestador_stage")
    )
    daily_keys = [*GEO_COLUMNS, "fecha"]
    deltas_df = (
        changes_df.join(locations_df, "provider_id")
        .withColumns(delta_exprs)
        .select(*daily_keys, *delta_exprs)
    )
    readings_df = read_table(spark, data_dir, "fact_calidad_stage").select(
        *daily_keys, F.lit(1).alias("readings")
    )

    events_df = union_all([readings_df, deltas_df]).dropna(subset=daily_keys).fillna(0)
    daily_totals_df = events_df.groupBy(*daily_keys).agg(
        *[F.sum(name).alias(name) for name in ["readings", *delta_exprs]]
    )
    running_window = Window.partitionBy(*GEO_COLUMNS).orderBy("fecha")
    return daily_totals_df.withColumns(
        {name: F.sum(name).over(running_window) for name in delta_exprs}
    ).filter("readings > 0")
