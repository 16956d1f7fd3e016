"""Audits of the sample rows that cleaning silently drops, nullifies, deduplicates or imputes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.functions.numbers import decimal_number, extract_first_number, measurement
from acequia.functions.text import all_of, any_of, fold_or_null
from acequia.operators.aggregates import rank_by_frequency
from acequia.operators.cleaning import prevent_filter_pushdown, map_columns
from acequia.operators.dedupe import repeated_rows
from acequia.operators.impute import compute_median_fills
from acequia.operators.sieve import split_join_candidates
from acequia.operators.skew import join_lookup
from acequia.plans import samples
from acequia.runtime import materialize, checkpoint_df
from acequia.schemas import GEO_COLUMNS, SAMPLE_KEY
from acequia.sources.tables import read_table
from acequia.sources.warehouse import Warehouse


def _read_accepted_samples(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    staged, catalog = samples.read_inputs(spark, data_dir)
    return samples.filter_valid_samples(samples.parse_samples(staged), catalog, as_of)


def find_rejected_rows(staged: DataFrame, catalog: DataFrame, as_of: date) -> DataFrame:
    """Return the ``seq`` and ``reason`` of each staged row that cleaning drops, plus ``kept_seq`` for duplicates."""
    validated = samples.add_rejection_reason(
        samples.parse_samples(staged), catalog, as_of
    ).select("seq", "reason", *SAMPLE_KEY)
    validated = materialize(validated, "judged", bulky=True)
    duplicates = repeated_rows(
        validated.filter("reason is null"), SAMPLE_KEY, "seq"
    ).select(
        "seq", F.lit("duplicate").alias("reason"), F.col("first_seq").alias("kept_seq")
    )
    invalid = validated.filter("reason is not null").select("seq", "reason")
    return duplicates.unionByName(invalid, allowMissingColumns=True)


def sample_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Write the rejected raw rows to ``quarantine_samples`` and return their rejection reasons."""
    staged, catalog = samples.read_inputs(spark, data_dir)
    reasons = checkpoint_df(find_rejected_rows(staged, catalog, as_of))
    _, candidates = split_join_candidates(staged, reasons, ["seq"])
    quarantined = join_lookup(candidates, reasons, ["seq"], "inner")
    return (
        Warehouse(spark, root)
        .replace("quarantine_samples", quarantined)
        .select("seq", "reason", "kept_seq")
    )


def duplicate_sample_keys(
    spark: SparkSession, data_dir: str, *, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Report duplicate sample keys, whether their values conflict, and whether deduplication loses all valid values."""
    readings = samples.nullify_implausible_values(
        _read_accepted_samples(spark, data_dir, as_of)
    )
    by_value = readings.groupBy(*SAMPLE_KEY, "valor").agg(
        F.min("seq").alias("seq"), F.count("*").alias("rows")
    )
    by_key = by_value.groupBy(
        *GEO_COLUMNS, "parametro", "fecha_muestra", "nombre_punto"
    ).agg(
        F.min("seq").alias("kept_seq"),
        F.sum("rows").alias("row_count"),
        F.count("valor").alias("distinct_values"),
        (F.min_by("valor", "seq").isNull() & (F.count("valor") > 0)).alias(
            "value_lost"
        ),
    )
    return by_key.filter("row_count > 1").select(
        "kept_seq", *by_key.drop("kept_seq").columns
    )


def grain_collisions(
    spark: SparkSession, data_dir: str, *, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Report the value range for each municipality, parameter and day with readings from multiple sampling points."""
    clean = samples.read_clean_readings(spark, data_dir, as_of)
    daily_stats = clean.groupBy(*GEO_COLUMNS, "parametro", "fecha_muestra").agg(
        F.count("*").alias("row_count"),
        F.min("valor").alias("min_valor"),
        F.max("valor").alias("max_valor"),
    )
    return daily_stats.filter("row_count > 1")


def imputation_audit(
    spark: SparkSession, data_dir: str, *, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Report, per parameter and department, how many clean readings were measured and how the rest were imputed."""
    group_keys = samples.MEDIAN_IMPUTATION_LEVELS[0]
    audit_columns = ["valor", "unidad", "implausible"]
    deduplicated = checkpoint_df(
        samples.deduplicate_samples(
            *samples.read_inputs(spark, data_dir), as_of, audit_columns
        ).select(*group_keys, *audit_columns)
    )
    counts = deduplicated.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"),
        F.count("valor").alias("measured"),
        F.count_if("implausible").alias("implausible"),
        F.count("unidad").alias("with_unit"),
    )
    unit_known = counts.groupBy("parametro").agg(
        (F.sum("with_unit") > 0).alias("unit_known")
    )
    fill_values = compute_median_fills(
        deduplicated, "valor", samples.MEDIAN_IMPUTATION_LEVELS
    )
    null_count = F.col("row_count") - F.col("measured")
    fill_level = F.col("fill_level")
    return (
        counts.join(unit_known, "parametro")
        .join(fill_values, group_keys, "left")
        .select(
            *group_keys,
            "row_count",
            "measured",
            F.when(fill_level == 0, null_count)
            .otherwise(0)
            .alias("filled_by_department"),
            F.when(fill_level == 1, null_count)
            .otherwise(0)
            .alias("filled_by_parameter"),
            F.when(fill_level.isNull(), null_count).otherwise(0).alias("still_null"),
            "implausible",
            F.when(F.col("unit_known"), F.col("row_count") - F.col("with_unit"))
            .otherwise(0)
            .alias("units_filled"),
            "fill_value",
        )
    )


def range_violations(
    spark: SparkSession, data_dir: str, *, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Report the out-of-range reading count and latest violation date per municipality and range rule."""
    rule_checks = [
        F.when(
            rule.applies("parametro"),
            F.struct(
                F.lit(name).alias("rule_name"),
                rule.broken("parametro", "valor").alias("broken"),
            ),
        )
        for name, rule in rules.PLAUSIBLE_RANGES.items()
    ]
    readings = prevent_filter_pushdown(
        _read_accepted_samples(spark, data_dir, as_of), ["valor"]
    ).dropna(subset=["valor"])
    results = readings.select(
        *GEO_COLUMNS, "fecha_muestra", F.inline(F.array(*rule_checks))
    ).dropna(subset=["rule_name"])
    totals = results.groupBy(*GEO_COLUMNS, "rule_name").agg(
        F.count("*").alias("readings"),
        F.count_if("broken").alias("violations"),
        F.max(F.when(F.col("broken"), F.col("fecha_muestra"))).alias("last_violation"),
    )
    return totals.filter("violations > 0")


def unit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each parameter's units by frequency. Readings are never converted, so mixed units distort medians."""
    readings = read_table(spark, data_dir, "fact_calidad_stage").dropna(
        subset=["parametro"]
    )
    return rank_by_frequency(readings, ["parametro"], "unidad")


def misread_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results that cleaning parses incorrectly, such as ``7,2`` as 72 or ``1.2E+03`` as 1.203.

    Each parsed value is compared with the first number in the raw text (``meant``). ``caught`` indicates whether a
    range rule later removes the incorrect value; the remaining values are loaded into the warehouse.
    """
    staged = read_table(spark, data_dir, "stg_new")
    parsed = staged.select(
        "seq",
        fold_or_null("propiedad_observada").alias("parametro"),
        "resultado",
        measurement("resultado").alias("read_as"),
        extract_first_number("resultado").alias("meant"),
    )
    is_out_of_range = any_of(
        rule.broken("parametro", "read_as") for rule in rules.PLAUSIBLE_RANGES.values()
    )
    misparsed = prevent_filter_pushdown(parsed, ["read_as", "meant"]).filter(
        "read_as != meant"
    )
    return misparsed.withColumn("caught", F.coalesce(is_out_of_range, F.lit(False)))


def repairable_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates that cleaning nullifies but a simple ``repair`` would move inside the country's bounding box."""
    coord_columns = [*rules.BOUNDING_BOX]
    staged = read_table(spark, data_dir, "stg_new").withColumn(
        "comma", F.concat(*coord_columns).contains(",")
    )
    parsed = prevent_filter_pushdown(
        map_columns(
            staged,
            coord_columns,
            lambda name: decimal_number(F.translate(name, ",", ".")),
        ),
        coord_columns,
    )
    lat, lon = map(F.col, coord_columns)
    candidates = {
        "decimal_comma": (lat, lon),
        "swapped": (lon, lat),
        "unsigned": (lat, -lon),
    }
    repairs = [
        F.when(
            all_of(
                value.between(*rules.BOUNDING_BOX[name])
                for name, value in zip(coord_columns, coords)
            ),
            F.struct(
                F.lit(repair).alias("repair"),
                *[value.alias(name) for name, value in zip(coord_columns, coords)],
            ),
        )
        for repair, coords in candidates.items()
    ]
    repaired = parsed.withColumn("fix", F.coalesce(*repairs)).dropna(subset=["fix"])
    return repaired.filter("comma or fix.repair != 'decimal_comma'").select(
        "seq", "fix.*"
    )
