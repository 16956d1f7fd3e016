"""The data quality gate that runs before publishing, and non-blocking quality warnings."""

from __future__ import annotations

import logging
from datetime import date
from importlib import resources

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia import rules
from acequia.functions.numbers import share
from acequia.functions.text import matches_regex
from acequia.operators import checks
from acequia.operators.aggregates import build_aggregate_report
from acequia.operators.cleaning import union_sources
from acequia.operators.expectations import parse_suite, validate
from acequia.plans import dimensions, providers, samples
from acequia.runtime import checkpoint_df, run_concurrently
from acequia.schemas import DAILY_KEY, GEO_COLUMNS, PROVIDER_KEY, SAMPLE_KEY
from acequia.sources import files
from acequia.sources.tables import read_table, read_tables
from acequia.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

TABLES_KEYED_BY_PLACE = (
    "stg_new",
    "dim_prestador_stage",
    "fact_calidad_stage",
    "stored_prestadores",
)


def build_provider_checks() -> list[checks.Check]:
    """Return the null and uniqueness checks for the consolidated provider table."""
    return [
        checks.null_key_check("nulls_clean_staging", ["nombre", *PROVIDER_KEY]),
        checks.UniqueKeyCheck("dups_clean_staging", PROVIDER_KEY),
    ]


def build_reading_checks() -> list[checks.RowCheck]:
    """Return the pH and chlorine range checks that apply to any table of readings."""
    return [
        checks.RowCheck("ph_fuera_0_14", rules.PH.broken("parametro", "valor")),
        checks.RowCheck(
            "cloro_fuera_0_5", rules.CHLORINE_RANGE.broken("parametro", "valor")
        ),
    ]


def build_sample_checks(as_of: date) -> list[checks.Check]:
    """Return the checks for the clean sample table. Same-day readings from multiple points are non-blocking."""
    return [
        checks.null_key_check("nulls_clean_calidad", DAILY_KEY),
        checks.UniqueKeyCheck("dups_calidad_punto", SAMPLE_KEY),
        checks.UniqueKeyCheck("colisiones_calidad_muni_dia", DAILY_KEY, blocking=False),
        checks.date_range_check(
            "fechas_fuera_rango", "fecha_muestra", rules.MIN_SAMPLE_DATE, as_of
        ),
        checks.paired_null_check("latlon_despareados", "latitud", "longitud"),
        checks.bounding_box_check("coords_fuera_col", rules.BOUNDING_BOX),
        *build_reading_checks(),
    ]


def pair_tables_with_checks(
    providers_df: DataFrame, samples_df: DataFrame, as_of: date
) -> checks.CheckedTables:
    """Map each clean table's name to its DataFrame and checks."""
    return {
        "clean_staging": (providers_df, build_provider_checks()),
        "clean_calidad": (samples_df, build_sample_checks(as_of)),
    }


def compute_gate_metrics(
    providers_df: DataFrame, samples_df: DataFrame, as_of: date
) -> DataFrame:
    """Compute the twelve quality gate metrics. Pass them to ``checks.raise_on_failure`` to enforce the gate."""
    return checks.run_quality_checks(
        pair_tables_with_checks(providers_df, samples_df, as_of)
    )


def _is_read_error(error: Exception) -> bool:
    return isinstance(
        error, (FileNotFoundError, AnalysisException)
    ) or "FAILED_READ_FILE" in str(error)


def _verify_table_integrity(snapshot: Snapshot, table_name: str) -> None:
    """Decode every value in a table and raise FileNotFoundError if its row count differs from the committed count."""
    df = snapshot.read(table_name)
    df.write.format("noop").mode("append").save()
    if (actual_count := df.count()) != snapshot.row_count(table_name):
        raise FileNotFoundError(
            f"Its files hold {actual_count} rows instead of {snapshot.row_count(table_name)}"
        )


def compute_warehouse_gate_metrics(
    snapshot: Snapshot, as_of: date, thorough: bool = False
) -> DataFrame:
    """Compute the quality gate metrics for the stored clean tables. A missing or corrupt table is treated as empty.

    ``thorough`` adds one full scan, which also detects missing files and corruption in columns that no check reads.
    """

    def run_checks(verify_integrity: bool) -> DataFrame:
        tables = {}
        for name, table_checks in {
            "clean_staging": build_provider_checks(),
            "clean_calidad": build_sample_checks(as_of),
        }.items():
            try:
                tables[name] = snapshot.read(name), table_checks
                if verify_integrity:
                    _verify_table_integrity(snapshot, name)
            except Exception as error:
                if not _is_read_error(error):
                    raise
                log.error("Cannot read %s: %.500s", name, error)
                tables[name] = snapshot.spark.range(0), []
        return checks.run_quality_checks(tables)

    try:
        return run_checks(verify_integrity=thorough)
    except Exception as error:
        if not _is_read_error(error):
            raise
    # Corruption only surfaces during a scan. After a read error, scan each table separately to find the corrupt one.
    return run_checks(verify_integrity=True)


def read_uncleaned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the staged registry file and typed samples with the clean tables' column names, without cleaning them."""
    column_renames = {"nit": "provider_id", **providers.SERVICE_PLACE_RENAMES}
    return read_table(spark, data_dir, "stg_old").withColumnsRenamed(
        column_renames
    ), samples.type_samples(spark, data_dir)


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = rules.SNAPSHOT_DATE,
    enforce: bool = False,
) -> DataFrame:
    """Clean the staged tables and return the quality gate metrics. With ``enforce``, raise if the gate fails."""
    cleaning_tasks = [
        lambda: checkpoint_df(
            providers.read_consolidated(spark, data_dir).select("nombre", *PROVIDER_KEY)
        ),
        lambda: samples.build_clean_samples(
            *samples.read_inputs(spark, data_dir), as_of
        ),
    ]
    report_df = compute_gate_metrics(*run_concurrently(spark, cleaning_tasks), as_of)
    if enforce:
        checks.raise_on_failure(report_df)
    return report_df


def gate_blocks_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Publish an uncleaned batch only if it passes the quality gate. Return the report either way."""
    registry_df, typed_samples_df = read_uncleaned(spark, data_dir)
    report_df = compute_gate_metrics(
        registry_df, checkpoint_df(typed_samples_df.drop("seq", "unidad")), as_of
    )
    with Warehouse(spark, root).transaction() as tx:
        dimensions.bootstrap_from_stored_providers(tx, data_dir, "dim_prestadores")
        try:
            checks.raise_on_failure(report_df)
        except checks.QualityError as error:
            log.warning("Not published. %s", error)
        else:
            dimensions.publish_directory(tx, registry_df)
    return report_df


def load_suite(spark: SparkSession, path: str | None = None) -> list[dict]:
    """Load a JSON expectation suite. The bundled default requires rows and a non-null department and municipality."""
    bundled_suite = resources.files(__package__) / "geography_suite.json"
    return parse_suite(
        files.read_text(spark, path) if path else bundled_suite.read_text("utf-8")
    )


def expectation_suite(
    spark: SparkSession, data_dir: str, *, suite_path: str | None = None
) -> DataFrame:
    """Validate the tables keyed by location against a JSON expectation suite, by default the bundled one."""
    suite = load_suite(spark, suite_path)
    tables = read_tables(spark, data_dir, *TABLES_KEYED_BY_PLACE)
    return union_sources(
        {name: validate(df, suite) for name, df in tables.items()}, "table_name"
    )


def warn_unknown_share(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.05
) -> DataFrame:
    """Flag each service or location column whose share of unknown provider values exceeds ``threshold``."""
    row_specs = [
        {
            "columna": name,
            "total_rows": F.count("*"),
            "unknown_rows": F.count_if(F.col(name) == rules.UNKNOWN),
        }
        for name in ["servicio", *GEO_COLUMNS]
    ]
    unknown_share = share("unknown_rows", "total_rows")
    counts_df = build_aggregate_report(
        providers.read_consolidated(spark, data_dir), row_specs
    )
    return counts_df.withColumns(
        {"share": unknown_share, "warning": unknown_share > threshold}
    )


def warn_contact_format(
    spark: SparkSession,
    data_dir: str,
    *,
    email_pattern: str = rules.EMAIL_PATTERN,
    phone_pattern: str = rules.PHONE_PATTERN,
) -> DataFrame:
    """Count the consolidated providers' missing, well-formed and malformed email addresses and phone numbers."""
    format_checks = {
        "email": matches_regex("email", email_pattern),
        "telefono": matches_regex(
            F.translate("telefono", rules.PHONE_PUNCTUATION, ""), phone_pattern
        ),
    }
    row_specs = [
        {
            "columna": name,
            "missing": F.count_if(F.isnull(name)),
            "well_formed": F.count_if(is_valid),
            "doubtful": F.count_if(~is_valid),
            "warning": F.count_if(~is_valid) > 0,
        }
        for name, is_valid in format_checks.items()
    ]
    return build_aggregate_report(
        providers.read_consolidated(spark, data_dir), row_specs
    )
