"""Run individual read and write steps in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.functions.csv_text import detect_encoding
from acequia.functions.text import normalize_header_array
from acequia.operators.cleaning import union_sources
from acequia.operators.skew import join_lookup
from acequia.plans import staging
from acequia.plans.steps.profile_steps import profile_nulls
from acequia.schemas import API_COLUMNS
from acequia.sources import archive, csv_files, pulls
from acequia.sources.csv_pieces import split_contents_into_chunks
from acequia.sources.reports import write_reports
from acequia.sources.tables import read_table, read_tables, get_table_path
from acequia.sources.warehouse import Warehouse


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sample files with the union of all their columns, including those that staging drops."""
    csv_dir = archive.extract_files(read_table(spark, data_dir, "sample_files"))
    return csv_files.read_csv(spark, csv_dir, id_pattern=archive.FILE_ID_PATTERN)


def csv_mixed_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry names and departments with each file's detected encoding, to help spot mojibake."""
    files_df = read_table(spark, data_dir, "registry_files")
    columns = ["nombre", "departamento_prestacion"]
    records_df = csv_files.read_csv(
        spark, archive.extract_files(files_df), columns, archive.FILE_ID_PATTERN
    )
    encodings_df = files_df.select(
        "file_id", detect_encoding(F.col("content")).alias("encoding")
    )
    return join_lookup(records_df, encodings_df, ["file_id"])


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw header in the source files with its normalized column name and occurrence count."""
    files_df = union_sources(
        read_tables(spark, data_dir, "sample_files", "registry_files"), "table_name"
    )
    headers_df = (
        split_contents_into_chunks(files_df)
        .filter("piece_no = 0")
        .groupBy("table_name", "header")
        .count()
    )
    header_pairs = F.inline(
        F.arrays_zip("header", normalize_header_array(F.col("header")))
    ).alias("header", "columna")
    exploded_df = headers_df.select("table_name", header_pairs, "count")
    return exploded_df.groupBy("table_name", "header", "columna").agg(
        F.sum("count").alias("uses")
    )


def json_pages_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every API response into records, to recover partial data from failed pulls."""
    responses_df = read_table(spark, data_dir, "api_responses").select(
        *pulls.PAGE_KEY, "attempt", "body"
    )
    return pulls.explode_page_records(responses_df, API_COLUMNS)


def replace_table(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Overwrite the warehouse's sample staging table from ``data_dir`` and return it with its original ``seq``."""
    with Warehouse(spark, root).transaction() as tx:
        staging.StagedTable(get_table_path(data_dir, "stg_new")).stage(tx, "stg_new")
    return tx.read("stg_new").withColumn("seq", F.col("seq.record_no"))


def write_report_csv(
    spark: SparkSession, data_dir: str, *, report_dir: str | None = None
) -> DataFrame:
    """Write the missing-value report for the staged tables as CSV and read it back."""
    report_df = profile_nulls(spark, data_dir)
    output_dir = write_reports({"missing_values": report_df}, report_dir)
    return spark.read.csv(
        f"{output_dir}/missing_values", report_df.schema, header=True, escape='"'
    )
