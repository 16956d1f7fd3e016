"""The rules that clean samples, each applied to all staged rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from acequia import rules
from acequia.functions.dates import parse_day
from acequia.functions.numbers import measurement
from acequia.functions.text import fold
from acequia.operators import cleaning
from acequia.operators.dedupe import keep_first
from acequia.plans.samples import type_samples
from acequia.schemas import GEO_COLUMNS, SAMPLE_KEY
from acequia.sources.tables import read_table

NAME_COLUMNS = [*GEO_COLUMNS, "propiedad_observada"]


def _read_staged_samples(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "stg_new").select("seq", *columns)


def require_non_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop samples with a null or blank location, parameter or date."""
    required_columns = [*NAME_COLUMNS, "fecha"]
    return cleaning.drop_blank_rows(
        _read_staged_samples(spark, data_dir, *required_columns),
        required_columns,
        trim=True,
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, uppercase and strip accents from each sample's location and parameter."""
    return cleaning.map_columns(
        _read_staged_samples(spark, data_dir, *NAME_COLUMNS), NAME_COLUMNS, fold
    )


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's raw date string and parsed date."""
    return _read_staged_samples(spark, data_dir, "fecha").withColumn(
        "fecha_muestra", parse_day("fecha")
    )


def extract_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's raw result string and parsed numeric value."""
    return _read_staged_samples(spark, data_dir, "resultado").withColumn(
        "valor", measurement("resultado")
    )


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep samples whose normalized department is in the catalog."""
    catalog = read_table(spark, data_dir, "cat_departamentos")
    return cleaning.filter_domain(
        normalize_text(spark, data_dir), "departamento", catalog
    )


def filter_date_range(
    spark: SparkSession, data_dir: str, *, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Keep samples dated from 2000 through ``as_of``."""
    parsed_df = cleaning.prevent_filter_pushdown(
        standardize_dates(spark, data_dir), ["fecha_muestra"]
    )
    return cleaning.filter_date_range(
        parsed_df, "fecha_muestra", rules.MIN_SAMPLE_DATE, as_of
    )


def bound_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's coordinates, nulling each one independently if it is outside the country's bounding box."""
    coordinates_df = type_samples(spark, data_dir).select("seq", *rules.BOUNDING_BOX)
    return cleaning.nullify_out_of_bounds_coordinates(
        coordinates_df, rules.BOUNDING_BOX
    )


def pair_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's coordinates, nulling both if either is missing or out of bounds."""
    return cleaning.propagate_nulls(
        bound_coordinates(spark, data_dir), [*rules.BOUNDING_BOX]
    )


def null_implausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's reading, nulled and flagged if it is outside the plausible range for its parameter."""
    readings_df = type_samples(spark, data_dir).select("seq", "parametro", "valor")
    return cleaning.nullify_implausible_readings(
        readings_df, "parametro", "valor", rules.PLAUSIBLE_RANGES.values()
    )


def dedupe_nullable_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first parsed row per sample key, valid or not. Null monitoring point names compare as equal."""
    return keep_first(type_samples(spark, data_dir), SAMPLE_KEY, ["seq"])
