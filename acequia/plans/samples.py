"""Build the clean table from staged water samples: parse, validate, deduplicate and impute, in that order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.functions.dates import parse_day
from acequia.functions.numbers import decimal_number, measurement
from acequia.functions.text import blank_to_null, fold_or_null
from acequia.operators import cleaning
from acequia.operators.dedupe import keep_first
from acequia.operators.impute import (
    apply_fills,
    impute_median,
    impute_mode,
    compute_median_fills,
)
from acequia.operators.sieve import is_large, split_duplicate_candidates
from acequia.operators.skew import join_lookup
from acequia.plans import views
from acequia.runtime import materialize, run_concurrently
from acequia.schemas import SAMPLE_KEY
from acequia.sources.tables import read_table
from acequia.sources.warehouse import TableLayout, Warehouse

REQUIRED_COLUMNS = ["departamento", "municipio", "parametro", "fecha_muestra"]
MEDIAN_IMPUTATION_LEVELS = [["parametro", "departamento"], ["parametro"]]

# Partition by year and sort by date so that date filters can skip unrelated files and row groups.
YEARLY_LAYOUT = TableLayout(
    "year(fecha_muestra)", ["fecha_muestra", "departamento", "municipio"]
)

Catalog = DataFrame | Sequence[str]


def parse_samples(
    staged_df: DataFrame, fail_on_unreadable: bool = False, keep: Sequence[Column] = ()
) -> DataFrame:
    """Parse staged rows into typed columns.

    An unparseable date, result or coordinate becomes null, or fails the job if ``fail_on_unreadable`` is set.
    The expressions in ``keep`` are evaluated against the staged row and appended unchanged.
    """

    def check_parsed(
        raw_column: str, value: Column, content_pattern: str = "[^ ]"
    ) -> Column:
        return (
            cleaning.require_parsed(
                value, F.col(raw_column).rlike(content_pattern), raw_column
            )
            if fail_on_unreadable
            else value
        )

    return staged_df.select(
        "seq",
        fold_or_null("departamento").alias("departamento"),
        fold_or_null("municipio").alias("municipio"),
        check_parsed("fecha", parse_day("fecha")).alias("fecha_muestra"),
        fold_or_null("propiedad_observada").alias("parametro"),
        check_parsed(
            "resultado", measurement("resultado"), content_pattern="[0-9.-]"
        ).alias("valor"),
        blank_to_null("unidad_del_resultado").alias("unidad"),
        blank_to_null("nombre_del_punto_de_monitoreo").alias("nombre_punto"),
        check_parsed("latitud", decimal_number("latitud")).alias("latitud"),
        check_parsed("longitud", decimal_number("longitud")).alias("longitud"),
        *keep,
    )


def filter_valid_samples(
    samples_df: DataFrame, catalog: Catalog, as_of: date
) -> DataFrame:
    """Keep parsed samples with all required columns, a department in the catalog and a valid date up to ``as_of``."""
    complete_df = cleaning.prevent_filter_pushdown(samples_df, REQUIRED_COLUMNS).dropna(
        subset=REQUIRED_COLUMNS
    )
    in_range_df = cleaning.filter_date_range(
        complete_df, "fecha_muestra", rules.MIN_SAMPLE_DATE, as_of
    )
    return cleaning.filter_domain(in_range_df, "departamento", catalog)


def add_rejection_reason(
    samples_df: DataFrame, catalog: DataFrame, as_of: date
) -> DataFrame:
    """Add a ``reason`` column with the first validation rule that a parsed sample fails, or null if it is valid."""
    departments_df = (
        catalog.select("departamento").distinct().withColumn("listed", F.lit(True))
    )
    reason = (
        F.when(F.isnull("departamento"), "missing_department")
        .when(F.isnull("municipio"), "missing_municipality")
        .when(F.isnull("parametro"), "missing_parameter")
        .when(F.isnull("fecha_muestra"), "bad_date")
        .when(F.isnull("listed"), "unknown_department")
        .when(
            ~F.col("fecha_muestra").between(rules.MIN_SAMPLE_DATE, as_of),
            "date_out_of_range",
        )
    )
    return (
        join_lookup(samples_df, departments_df, ["departamento"])
        .withColumn("reason", reason)
        .drop("listed")
    )


def nullify_implausible_values(samples_df: DataFrame) -> DataFrame:
    """Set out-of-bounds coordinates, incomplete coordinate pairs and implausible readings to null."""
    bounded_df = cleaning.propagate_nulls(
        cleaning.nullify_out_of_bounds_coordinates(samples_df, rules.BOUNDING_BOX),
        [*rules.BOUNDING_BOX],
    )
    return cleaning.nullify_implausible_readings(
        bounded_df, "parametro", "valor", rules.PLAUSIBLE_RANGES.values()
    )


def deduplicate_samples(
    staged_df: DataFrame,
    catalog: Catalog,
    as_of: date,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first valid row per sample key in arrival order, before imputation, even if its reading is null.

    Spark cannot prune columns through the deduplication, so list those needed besides the key and seq in ``carry``.
    A large table is parsed once and materialized to shared storage, and only duplicate candidates are shuffled.
    """
    valid_df = nullify_implausible_values(
        filter_valid_samples(parse_samples(staged_df), catalog, as_of)
    )
    valid_df = valid_df.select("seq", *SAMPLE_KEY, *carry) if carry else valid_df
    if not is_large(staged_df):
        return keep_first(valid_df, SAMPLE_KEY, ["seq"])
    unique_df, candidates_df = split_duplicate_candidates(
        materialize(valid_df, "typed", bulky=True), SAMPLE_KEY, reread=True
    )
    return unique_df.unionByName(
        materialize(
            keep_first(candidates_df, SAMPLE_KEY, ["seq"]), "first-arrivals", bulky=True
        )
    )


def materialize_deduplicated_samples(
    staged_df: DataFrame,
    catalog: Catalog,
    as_of: date,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Materialize the result of ``deduplicate_samples`` for jobs that read it more than once."""
    deduplicated_df = deduplicate_samples(staged_df, catalog, as_of, carry)
    return (
        deduplicated_df
        if is_large(staged_df)
        else materialize(deduplicated_df, "measured")
    )


def build_clean_samples(
    staged_df: DataFrame, catalog: Catalog, as_of: date
) -> DataFrame:
    """Build the clean sample table.

    Missing units are imputed with the mode per parameter. Missing readings are imputed with the median per
    parameter and department, falling back to the median per parameter.
    """
    deduplicated_df = materialize_deduplicated_samples(staged_df, catalog, as_of).drop(
        "implausible"
    )
    tasks = [
        lambda: impute_mode(deduplicated_df, "unidad", ["parametro"]),
        lambda: compute_median_fills(
            deduplicated_df, "valor", MEDIAN_IMPUTATION_LEVELS
        ),
    ]
    with_units_df, median_fills = run_concurrently(deduplicated_df.sparkSession, tasks)
    return apply_fills(with_units_df, "valor", median_fills)


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the staged samples and the department catalog."""
    return read_table(spark, data_dir, "stg_new"), read_table(
        spark, data_dir, "cat_departamentos"
    )


def read_clean_readings(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Return only the keys and readings of the clean samples, for jobs that need no units or coordinates."""
    deduplicated_df = materialize_deduplicated_samples(
        *read_inputs(spark, data_dir), as_of, carry=["valor"]
    )
    return impute_median(deduplicated_df.drop("seq"), "valor", MEDIAN_IMPUTATION_LEVELS)


def type_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged samples with normalized names and a parsed date, reading and coordinates."""
    return parse_samples(read_table(spark, data_dir, "stg_new"))


def clean_calidad(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Overwrite the clean sample table in the warehouse at ``root`` and publish its preview."""
    stored_df = Warehouse(spark, root).replace(
        "clean_calidad",
        build_clean_samples(*read_inputs(spark, data_dir), as_of),
        YEARLY_LAYOUT,
    )
    views.publish_sample_preview(stored_df)
    return stored_df


def quality_daily(
    spark: SparkSession, data_dir: str, *, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Publish a view of the median reading and most frequent unit per municipality, day and parameter."""
    return views.publish_daily_quality(
        build_clean_samples(*read_inputs(spark, data_dir), as_of)
    )
