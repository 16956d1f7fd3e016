"""Merge the registry file and the registry API into one provider table, in strict or lenient mode.

The *strict* table is canonical: normalized, validated against the catalog and imputed. The *lenient* table drops
only duplicates and keeps the contact columns; it is the one that feeds the dimensions. When deduplicating, both
prefer file rows over API rows, then earlier rows over later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.functions.text import (
    blank_to_null,
    canonicalize,
    entity_key,
    first_non_blank,
    fold,
    upper_trimmed,
)
from acequia.operators import cleaning
from acequia.operators.dedupe import keep_first
from acequia.operators.impute import impute_mode, impute_mode_or_default
from acequia.operators.sieve import split_duplicate_candidates
from acequia.plans import views
from acequia.runtime import checkpoint_df
from acequia.schemas import (
    CONTACT_COLUMNS,
    GEO_COLUMNS,
    PROVIDER_COLUMNS,
    PROVIDER_KEY,
    REGISTRY_COLUMNS,
    build_string_ddl,
)
from acequia.sources.tables import read_table
from acequia.sources.warehouse import Warehouse

ARRIVAL_ORDER_COLUMNS = ["source_rank", "seq"]
IDENTITY_COLUMNS = ["nombre", *GEO_COLUMNS, "servicio"]
SERVICE_PLACE_RENAMES = {
    "departamento_prestacion": "departamento",
    "municipio_prestacion": "municipio",
}


def union_registries(registry_df: DataFrame, api_df: DataFrame) -> DataFrame:
    """Union the staged file rows (``source_rank`` 0) with the API rows (1), which have no tax ID or contacts."""
    combined_df = cleaning.union_sources(
        {0: registry_df, 1: api_df.drop("nit", *CONTACT_COLUMNS)}, "source_rank"
    )
    return cleaning.add_missing_columns(
        combined_df, build_string_ddl(REGISTRY_COLUMNS)
    ).select(*ARRIVAL_ORDER_COLUMNS, *REGISTRY_COLUMNS)


def standardize_strict(registrations_df: DataFrame) -> DataFrame:
    """Normalize rows with a name, location and service, derive ``provider_id``, and canonicalize service and status."""
    complete_df = registrations_df.withColumnsRenamed(SERVICE_PLACE_RENAMES).dropna(
        subset=IDENTITY_COLUMNS
    )
    normalized_df = cleaning.map_columns(
        complete_df, ["nombre", *GEO_COLUMNS, "clasificacion"], fold
    )
    derived_columns = {
        "provider_id": entity_key(
            F.trim("nit"), ["nombre", *GEO_COLUMNS, fold("servicio")]
        ),
        "servicio": canonicalize("servicio", rules.SERVICE_PATTERNS, fold("servicio")),
        "estado": canonicalize(
            "estado", rules.STATUS_PATTERNS, F.lit(rules.OTHER_STATUS)
        ),
    }
    return normalized_df.withColumns(derived_columns).select(
        *ARRIVAL_ORDER_COLUMNS, *PROVIDER_COLUMNS
    )


def strict(
    registrations_df: DataFrame, catalog: DataFrame | Sequence[str]
) -> DataFrame:
    """Build the canonical provider table. Rows with a blank name or location still count toward the imputed mode."""
    standardized_df = cleaning.prevent_filter_pushdown(
        standardize_strict(registrations_df), ["departamento"]
    )
    deduplicated_df = keep_first(
        cleaning.filter_domain(standardized_df, "departamento", catalog),
        PROVIDER_KEY,
        ARRIVAL_ORDER_COLUMNS,
    )
    imputed_df = impute_mode(
        checkpoint_df(deduplicated_df.drop(*ARRIVAL_ORDER_COLUMNS)),
        "clasificacion",
        ["servicio"],
    )
    return cleaning.drop_blank_rows(imputed_df, IDENTITY_COLUMNS)


def standardize_lenient(registrations_df: DataFrame) -> DataFrame:
    """Trim values and derive ``provider_id``. A blank service location falls back to the registered address."""
    location_columns = {
        name: F.upper(
            first_non_blank(
                f"{name}_prestacion", f"{name}_domicilio", default=rules.UNKNOWN
            )
        )
        for name in GEO_COLUMNS
    }
    normalized_df = registrations_df.withColumns(
        {
            "nombre": first_non_blank("nombre", default=rules.UNKNOWN),
            "servicio": F.upper(first_non_blank("servicio", default=rules.UNKNOWN)),
            **location_columns,
            **{
                name: F.upper(blank_to_null(name))
                for name in ("estado", "clasificacion")
            },
            **{name: blank_to_null(name) for name in CONTACT_COLUMNS},
        }
    )
    order_columns = registrations_df.drop(*REGISTRY_COLUMNS).columns
    keyed_df = normalized_df.withColumn(
        "provider_id", entity_key("nit", IDENTITY_COLUMNS)
    )
    return keyed_df.select(*PROVIDER_COLUMNS, *CONTACT_COLUMNS, *order_columns)


def consolidate_lenient(registrations_df: DataFrame) -> DataFrame:
    """Standardize and deduplicate the registrations into the consolidated provider table."""
    unique_df, candidates_df = split_duplicate_candidates(
        standardize_lenient(registrations_df), PROVIDER_KEY, reread=True
    )
    return (
        keep_first(candidates_df, PROVIDER_KEY, ARRIVAL_ORDER_COLUMNS)
        .unionByName(unique_df)
        .drop(*ARRIVAL_ORDER_COLUMNS)
    )


def normalize_place_names(providers_df: DataFrame) -> DataFrame:
    """Normalize the consolidated providers' place names to match the unaccented spelling in the samples."""
    return cleaning.map_columns(providers_df, GEO_COLUMNS, fold)


def read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the staged rows of both registries."""
    return union_registries(
        *(read_table(spark, data_dir, name) for name in ("stg_old", "stg_api"))
    )


def read_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the consolidated provider table from ``data_dir`` without writing it."""
    return consolidate_lenient(read_registrations(spark, data_dir))


def providers_strict(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Replace the canonical provider table in the warehouse at ``root``."""
    providers_df = strict(
        read_registrations(spark, data_dir),
        read_table(spark, data_dir, "cat_departamentos"),
    )
    return Warehouse(spark, root).replace("providers_strict", providers_df)


def providers_lenient(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Replace the consolidated provider table, ``clean_staging``, and publish its preview."""
    stored_df = Warehouse(spark, root).replace(
        "clean_staging", read_consolidated(spark, data_dir)
    )
    views.publish_provider_preview(stored_df)
    return stored_df


def impute_status_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing registry statuses with the mode for the same service and department."""
    registry_df = read_table(spark, data_dir, "stg_old").withColumnsRenamed(
        SERVICE_PLACE_RENAMES
    )
    columns = ["servicio", "departamento", "estado"]
    normalized_df = cleaning.map_columns(
        registry_df.select("seq", *columns), columns, upper_trimmed
    )
    return impute_mode_or_default(
        normalized_df, "estado", ["servicio", "departamento"], rules.OTHER_STATUS
    )
