"""Load source files and API pages into string-typed staging tables as a full refresh, and audit the inputs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.functions.csv_text import detect_encoding
from acequia.operators.cleaning import (
    add_missing_columns,
    normalize_headers,
    union_sources,
)
from acequia.operators.dedupe import repeated_rows
from acequia.runtime import create_literal_df, checkpoint_df
from acequia.schemas import (
    API_COLUMNS,
    CONTACT_COLUMNS,
    REGISTRY_COLUMNS,
    SAMPLE_COLUMNS,
    build_string_ddl,
)
from acequia.sources import archive, csv_files, files, pulls
from acequia.sources.csv_pieces import split_contents_into_chunks
from acequia.sources.jdbc import Database
from acequia.sources.tables import read_table, read_tables, get_table_path
from acequia.sources.warehouse import Transaction, Warehouse
from acequia.sources.web_service import PagedService, fetch_all_pages

STAGED_COLUMNS = {
    "stg_old": REGISTRY_COLUMNS,
    "stg_api": API_COLUMNS,
    "stg_new": SAMPLE_COLUMNS,
}
FAILED_PULLS_TABLE = "stg_api_failed_pulls"

# This struct sorts like a global sequence number without having to count the rows of earlier deliveries.
# Tables from different source types are unioned, so they must all use the same field names.
ARRIVAL_ORDER_TYPE = "struct<delivery bigint, record_no bigint>"


class ServiceError(Exception):
    """Raised when the API does not return all of its pages. ``failed`` holds the outcome of each failed pull."""

    def __init__(self, table: str, failed_pulls_df: DataFrame):
        self.failed = failed_pulls_df
        super().__init__(
            f"Failed pulls: {failed_pulls_df.count()}. {table} stays as it was; see {FAILED_PULLS_TABLE}."
        )


class Source(Protocol):
    """A data source for a staging table."""

    def stage(self, tx: Transaction, table: str) -> None:
        """Overwrite the table with its string columns plus a ``seq`` column of type ``ARRIVAL_ORDER_TYPE``."""

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a string that identifies this delivery, for change detection."""


def _add_arrival_order(
    df: DataFrame, delivery_id: Column | str, columns: Sequence[Column | str]
) -> DataFrame:
    return df.select(
        F.struct(delivery_id, "record_no").cast(ARRIVAL_ORDER_TYPE).alias("seq"),
        *columns,
    )


def _stage_responses(
    tx: Transaction, table: str, responses_df: DataFrame, required: bool = False
) -> None:
    records_df, failed_pulls_df = pulls.read_pulls(responses_df, STAGED_COLUMNS[table])
    if required and not failed_pulls_df.isEmpty():
        raise ServiceError(table, failed_pulls_df)
    tx.replace(table, _add_arrival_order(records_df, "pull_id", STAGED_COLUMNS[table]))
    tx.replace(FAILED_PULLS_TABLE, failed_pulls_df)


@dataclass(frozen=True)
class _FileBackedSource:
    path: str

    def fingerprint(self, spark: SparkSession) -> str:
        return files.fingerprint(spark, self.path)


@dataclass(frozen=True)
class CsvFiles(_FileBackedSource):
    """A CSV file or a directory of CSV files, ordered by path or by a numeric ID in the file name."""

    id_pattern: str | None = None

    def stage(self, tx: Transaction, table: str) -> None:
        records_df = csv_files.read_csv(
            tx.spark, self.path, STAGED_COLUMNS[table], self.id_pattern
        )
        tx.replace(
            table, _add_arrival_order(records_df, "file_id", STAGED_COLUMNS[table])
        )


class ArchivedCsvFiles(_FileBackedSource):
    """A Parquet table that stores one source CSV file per row."""

    def stage(self, tx: Transaction, table: str) -> None:
        CsvFiles(
            archive.extract_files(tx.spark.read.parquet(self.path)),
            archive.FILE_ID_PATTERN,
        ).stage(tx, table)


@dataclass(frozen=True)
class RecordedService(_FileBackedSource):
    """A Parquet table of recorded API responses. Only complete pulls are staged.

    If ``required`` is set, any failed pull raises ServiceError and nothing is staged, including complete pulls.
    """

    required: bool = False

    def stage(self, tx: Transaction, table: str) -> None:
        _stage_responses(tx, table, tx.spark.read.parquet(self.path), self.required)

    def fingerprint(self, spark: SparkSession) -> str:
        return f"{super().fingerprint(spark)} {self.required}"


class StagedTable(_FileBackedSource):
    """A Parquet table of rows staged elsewhere that already have a ``seq`` column, treated as a single delivery."""

    def stage(self, tx: Transaction, table: str) -> None:
        columns = STAGED_COLUMNS[table]
        source_df = tx.spark.read.parquet(self.path)
        records_df = add_missing_columns(
            normalize_headers(source_df), build_string_ddl(columns)
        )
        string_columns = [F.col(name).cast("string") for name in columns]
        tx.replace(
            table,
            _add_arrival_order(
                records_df.withColumn("record_no", F.col("seq")),
                F.lit(1),
                string_columns,
            ),
        )


@dataclass(frozen=True)
class LiveService:
    """The live API. If no service is configured, an empty table is staged.

    A failed pull also stages an empty table, unless ``required`` is set, in which case ServiceError is raised
    and the table is left unchanged.
    """

    service: PagedService | None = None
    required: bool = False

    def stage(self, tx: Transaction, table: str) -> None:
        if self.service and self.service.url:
            _stage_responses(
                tx, table, fetch_all_pages(tx.spark, self.service), self.required
            )
        else:
            _stage_responses(
                tx, table, create_literal_df(tx.spark, [], pulls.RESPONSE_SCHEMA)
            )

    def fingerprint(self, spark: SparkSession) -> str:
        return repr(self)


@contextmanager
def outages_recorded(warehouse: Warehouse) -> Iterator[None]:
    """On ServiceError, write the failed pulls separately and re-raise, since the aborted transaction commits nothing."""
    try:
        yield
    except ServiceError as error:
        warehouse.replace(FAILED_PULLS_TABLE, error.failed)
        raise


def extract(warehouse: Warehouse, table: str, source: Source) -> DataFrame:
    """Overwrite one staging table and return it with ``seq`` split into a file or pull ID and a record number."""
    with outages_recorded(warehouse), warehouse.transaction() as tx:
        source.stage(tx, table)
    delivery_id = F.col("seq.delivery").alias(
        "pull_id" if table == "stg_api" else "file_id"
    )
    return tx.read(table).select(delivery_id, "seq.record_no", *STAGED_COLUMNS[table])


def get_staged_sources(data_dir: str) -> dict[str, Source]:
    """Return the sources for the already staged tables in ``data_dir``, keyed by table name."""
    return {
        table: StagedTable(get_table_path(data_dir, table)) for table in STAGED_COLUMNS
    }


def get_archived_sources(
    data_dir: str, require_service: bool = False
) -> dict[str, Source]:
    """Return the sources for the archived files and API responses in ``data_dir``, keyed by target staging table."""
    return {
        "stg_old": ArchivedCsvFiles(get_table_path(data_dir, "registry_files")),
        "stg_api": RecordedService(
            get_table_path(data_dir, "api_responses"), require_service
        ),
        "stg_new": ArchivedCsvFiles(get_table_path(data_dir, "sample_files")),
    }


def extract_samples_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Stage water samples from the archived files, or from another ``source`` such as ``CsvFiles``."""
    return extract(
        Warehouse(spark, root),
        "stg_new",
        source or get_archived_sources(data_dir)["stg_new"],
    )


def extract_registry_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Stage the provider registry from the archived files, or from another ``source``."""
    return extract(
        Warehouse(spark, root),
        "stg_old",
        source or get_archived_sources(data_dir)["stg_old"],
    )


def extract_registry_api(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    source: Source | None = None,
) -> DataFrame:
    """Stage the records of every complete pull, from recorded responses or a ``LiveService`` passed as ``source``.

    Failed pulls are written to ``stg_api_failed_pulls``.
    """
    return extract(
        Warehouse(spark, root),
        "stg_api",
        source or get_archived_sources(data_dir)["stg_api"],
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sample file's column types from all of its values, to detect schema drift before staging."""
    contents_df = read_table(spark, data_dir, "sample_files").select(
        "file_id", "content"
    )
    return csv_files.infer_column_types(split_contents_into_chunks(contents_df))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's encoding and record counts, and the earlier file it duplicates, if any."""
    file_tables = read_tables(spark, data_dir, "sample_files", "registry_files")
    contents_df = union_sources(file_tables, "table_name").select(
        "table_name",
        "file_id",
        detect_encoding(F.col("content")).alias("encoding"),
        F.sha2("content", 256).alias("digest"),
        "content",
    )
    counts_df = checkpoint_df(
        csv_files.count_records_per_file(
            split_contents_into_chunks(contents_df), contents_df.drop("content").columns
        )
    )
    duplicates_df = repeated_rows(counts_df, ["table_name", "digest"], "file_id")
    copy_of_df = duplicates_df.select(
        "table_name", "file_id", F.col("first_file_id").alias("copy_of")
    )
    return counts_df.drop("digest").join(copy_of_df, ["table_name", "file_id"], "left")


def api_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pull's page, record and retry counts, and the resume offset if it failed."""
    return pulls.summarize_pulls(
        pulls.trace_pagination(read_table(spark, data_dir, "api_responses"))
    )


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str | None = None,
    table: str = "stg_old",
) -> DataFrame:
    """Write the staged registry to a table in the database at the JDBC ``url`` and read it back.

    Without a URL, an embedded database is used, which executors in other processes cannot access.
    """
    database = Database(url) if url else Database.embedded(spark)
    database.replace(table, read_table(spark, data_dir, "stg_old"))
    return database.read(spark, table, split_by="seq")


def widen_and_append(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write the API providers, evolve the schema to add the contact columns, and append the CSV providers."""
    common_columns = [
        "seq",
        "nombre",
        "departamento_prestacion",
        "municipio_prestacion",
        "servicio",
        "estado",
        "clasificacion",
    ]
    api_df = read_table(spark, data_dir, "stg_api").select(
        F.lit("api").alias("source"), *common_columns
    )
    csv_df = read_table(spark, data_dir, "stg_old").select(
        F.lit("csv").alias("source"), *common_columns, *CONTACT_COLUMNS
    )
    warehouse = Warehouse(spark, root)
    warehouse.replace("registrations", api_df)
    with warehouse.transaction() as tx:
        tx.add_columns("registrations", csv_df.schema)
        tx.append("registrations", csv_df)
    return warehouse.read("registrations")
