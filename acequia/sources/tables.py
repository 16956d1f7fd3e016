"""Read tables stored at ``<data_dir>/<name>.parquet``, as either a Parquet file or a directory of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acequia.schemas import TABLE_SCHEMAS
from acequia.sources import files

MIB = 1024 * 1024


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, raising FileNotFoundError if it does not exist."""
    path = get_table_path(data_dir, name)
    files.require_exists(spark, path)
    return spark.read.parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read multiple tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a file stream. The micro-batch size defaults to 128 MiB per core."""
    files.require_exists(spark, get_table_path(data_dir, name))
    batch_bytes = batch_bytes or 128 * MIB * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Use a glob so the path can match a single file; a plain path would have to be a directory.
    return reader.parquet(get_table_path(data_dir, f"{{{name}}}"))
