"""Streaming jobs for water quality. Each resumes from the warehouse at ``root``; see ``run_stream`` for ``every``."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.functions.numbers import is_finite
from acequia.functions.text import all_of
from acequia.operators import checks
from acequia.operators.aggregates import median_and_mode
from acequia.operators.cleaning import filter_date_range
from acequia.operators.dedupe import DedupeSpec
from acequia.operators.skew import join_lookup
from acequia.plans import dimensions, facts, quality, samples
from acequia.runtime import compute_scalar, checkpoint_df
from acequia.schemas import GEO_COLUMNS, QUALITY_FACT_KEY, SAMPLE_KEY
from acequia.sources.tables import read_table, stream_table
from acequia.sources.warehouse import Transaction, Warehouse
from acequia.streaming.sink import run_stream

DAILY_QUALITY_KEY = [*GEO_COLUMNS, "fecha", "parametro"]
LATE_THRESHOLD_DAYS = 31

FIRST_SAMPLE_PER_KEY = DedupeSpec(SAMPLE_KEY, ["seq"])
PARAMETER_TOTALS = DedupeSpec(
    [*GEO_COLUMNS, "parametro"],
    totals={"fecha": "max(fecha)", "readings": "sum(readings)"}
    | {name: f"bool_or({name})" for name in rules.SCORECARD_RANGES},
)

# Readings are append-only, so the version of an aggregate with the highest reading count is the latest.
LATEST_SCORECARD = DedupeSpec(GEO_COLUMNS, ["-mediciones"])
LATEST_DAILY_QUALITY = DedupeSpec(DAILY_QUALITY_KEY, ["-readings"])


def merge_samples(
    tx: Transaction, staged: DataFrame, catalog: DataFrame, as_of: date | Column
) -> None:
    """Merge valid samples into ``current_samples`` and append rejected raw rows to ``quarantine_arrivals``."""
    checked_df = samples.add_rejection_reason(
        samples.parse_samples(staged, keep=[F.struct("*").alias("raw")]), catalog, as_of
    )
    checked_df = checkpoint_df(
        checked_df.withColumn("raw", F.when(F.isnotnull("reason"), F.col("raw")))
    )
    tx.append(
        "quarantine_arrivals",
        checked_df.filter("reason is not null").select("raw.*", "reason"),
    )
    valid_df = samples.nullify_implausible_values(
        checked_df.filter("reason is null")
    ).drop("raw", "reason", "implausible")
    tx.fold("current_samples", valid_df, FIRST_SAMPLE_PER_KEY)


def _union_with_existing_rows(
    tx: Transaction,
    table: str,
    incoming_df: DataFrame,
    keys: list[str],
    partitions: list[int] | None = None,
) -> DataFrame:
    """Union incoming rows with existing rows that have the same keys, filtering the table before any shuffle."""
    if not tx.folders(table, partitions):
        return incoming_df
    existing_df = tx.read(table, partitions=partitions, reduced=False)
    return join_lookup(
        existing_df, incoming_df.select(*keys).distinct(), keys, "left_semi"
    ).unionByName(incoming_df)


def merge_scorecard(tx: Transaction, staged: DataFrame) -> None:
    """Add readings to the totals per municipality and parameter, and upsert the affected scorecard rows."""
    parameter = F.upper("parametro")
    alerts = [
        rule.broken(parameter, "valor").alias(name)
        for name, rule in rules.SCORECARD_RANGES.items()
    ]
    readings_df = facts.readings(staged).select(
        *GEO_COLUMNS, "parametro", "fecha", F.lit(1).alias("readings"), *alerts
    )
    incoming_df = checkpoint_df(PARAMETER_TOTALS(readings_df))
    updates_df = (
        PARAMETER_TOTALS(
            _union_with_existing_rows(tx, "parameter_totals", incoming_df, GEO_COLUMNS)
        )
        .groupBy(*GEO_COLUMNS)
        .agg(
            F.max("fecha").alias("fecha_ult_muestra"),
            *dimensions.range_status_aggregates(parameter),
            F.sum("readings").alias("mediciones"),
            F.count("*").alias("parametros_distintos"),
        )
    )
    tx.fold("current_scorecard", updates_df, LATEST_SCORECARD)
    tx.fold("parameter_totals", incoming_df, PARAMETER_TOTALS)


def revise_days(tx: Transaction, staged: DataFrame, as_of: date | Column) -> None:
    """Append readings to ``daily_readings`` and recompute the affected days in ``daily_quality``.

    An exact median cannot be updated incrementally, so the readings are retained, partitioned by month.
    """
    in_range_df = filter_date_range(
        staged.dropna(subset=DAILY_QUALITY_KEY), "fecha", rules.MIN_SAMPLE_DATE, as_of
    )
    incoming_df = checkpoint_df(
        in_range_df.select(
            *DAILY_QUALITY_KEY,
            F.when(is_finite("valor"), F.col("valor")).alias("valor"),
            "unidad",
        )
    )
    affected_df = _union_with_existing_rows(
        tx,
        "daily_readings",
        incoming_df,
        DAILY_QUALITY_KEY,
        compute_scalar(incoming_df, facts.MONTHLY_LAYOUT.touched()),
    )
    updates_df = median_and_mode(
        affected_df, DAILY_QUALITY_KEY, "valor", "unidad"
    ).toDF(*DAILY_QUALITY_KEY, "readings", "valor_mediana", "unidad_moda")
    tx.fold("daily_quality", updates_df, LATEST_DAILY_QUALITY)
    tx.append("daily_readings", incoming_df, facts.MONTHLY_LAYOUT)


def validate_loads(staged: DataFrame) -> DataFrame:
    """Return each load's row count, late row count, failure count per check, and pass/fail status."""
    row_checks = [
        checks.null_key_check("null_keys", QUALITY_FACT_KEY),
        checks.date_range_check(
            "fechas_fuera_rango", "fecha", rules.MIN_SAMPLE_DATE, F.col("load_date")
        ),
        checks.RowCheck(
            "late_rows",
            F.datediff("load_date", "fecha") > LATE_THRESHOLD_DAYS,
            blocking=False,
        ),
        *quality.build_reading_checks(),
    ]
    failure_counts = [
        F.count_if(check.faulty).alias(check.metric) for check in row_checks
    ]
    passed = all_of(F.col(check.metric) == 0 for check in row_checks if check.blocking)
    return (
        staged.groupBy("load_date")
        .agg(F.count("*").alias("row_count"), *failure_counts)
        .withColumn("passed", passed)
    )


def merge_verdicts(tx: Transaction, staged: DataFrame) -> None:
    """Merge a batch's validation counts into ``load_checks``. A load passes only if it passes in every batch."""
    results_df = validate_loads(staged)
    sum_exprs = {
        name: f"sum({name})" for name in results_df.drop("load_date", "passed").columns
    }
    tx.fold(
        "load_checks",
        results_df,
        DedupeSpec(["load_date"], totals=sum_exprs | {"passed": "bool_and(passed)"}),
    )


def stream_clean_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    every: str | None = None,
    as_of: date | Column = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Parse, validate and deduplicate incoming samples. Values are not imputed, and late data is always accepted."""
    handler = partial(
        merge_samples,
        catalog=read_table(spark, data_dir, "cat_departamentos"),
        as_of=as_of,
    )
    stream = stream_table(spark, data_dir, "stg_new")
    return run_stream(stream, Warehouse(spark, root), "current_samples", handler, every)


def stream_quality_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each municipality's pH and chlorine status and monitoring counts."""
    stream = stream_table(spark, data_dir, "fact_calidad_stage")
    return run_stream(
        stream, Warehouse(spark, root), "current_scorecard", merge_scorecard, every
    )


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    every: str | None = None,
    as_of: date | Column = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Maintain the daily median and most frequent unit per municipality and parameter, including late readings."""
    stream = stream_table(spark, data_dir, "fact_calidad_stage")
    return run_stream(
        stream,
        Warehouse(spark, root),
        "daily_quality",
        partial(revise_days, as_of=as_of),
        every,
    )


def stream_load_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run data quality checks on incoming readings and maintain a validation result per load."""
    stream = stream_table(spark, data_dir, "fact_calidad_stage")
    return run_stream(
        stream, Warehouse(spark, root), "load_checks", merge_verdicts, every
    )
