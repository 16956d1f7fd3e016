"""Spark session setup, the shared scratch directory, and checkpointing that survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    # Text parsing is expensive per byte, so even a table of a few megabytes benefits from a scan task per row group.
    "spark.sql.files.openCostInBytes": "1m",
    # Tables are partitioned by month; listing a few hundred directories on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Value counts compress so well that the default of 1 MB puts 100,000 rows of a window into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Each application has a single session, so per-session class loaders would only slow down codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # A refresh generates more classes than the default cache of 100 holds, and would compile some twice.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

HIGH_COMPRESSION_CODEC = "zstd"

_checkpointed_dfs: WeakSet[DataFrame] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("acequia").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use, which is at least the default parallelism."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="acequia-")
    if not active_dir or urlsplit(checkpoint_dir).path.rstrip("/") not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/acequia-{label}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` unless it is already materialized. Use for results that are read more than once."""
    if df not in _checkpointed_dfs:
        get_checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
        _checkpointed_dfs.add(df)
    return df


def compute_scalar(df: DataFrame, agg_expr: Column) -> Any:
    """Evaluate one aggregate over the whole DataFrame and return its value."""
    return df.agg(agg_expr).collect()[0][0]


def materialize(
    df: DataFrame, label: str, partition_by: str | None = None, bulky: bool = False
) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint directory and read it back.

    Use this instead of ``checkpoint_df`` in loops: a checkpoint inherits the size estimate of its plan, and that
    estimate multiplies with every join of every iteration. Filters on ``partition_by`` get partition pruning.
    Set ``bulky`` to compress a large table with Zstandard.
    """
    path = make_scratch_path(df.sparkSession, label)
    df.write.parquet(
        path,
        partitionBy=partition_by,
        compression=HIGH_COMPRESSION_CODEC if bulky else None,
    )
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _checkpointed_dfs.add(materialized_df)
    return materialized_df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently. All of them finish before the first error is raised."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
