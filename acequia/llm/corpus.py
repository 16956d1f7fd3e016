"""Shared Spark utilities for the corpus operators: Arrow sub-batching, output columns, IDs and checkpoints."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acequia.runtime import materialize

# NumPy processing needs about 50x the input text size in memory, so batches are split into sub-batches.
SUB_BATCH_BYTES = 1024 * 1024
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"


def slice_by_bytes(texts: pa.Array, target_bytes: int = SUB_BATCH_BYTES) -> list[slice]:
    """Return consecutive row slices of about ``target_bytes`` each. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    boundaries = np.flatnonzero(np.diff(offsets // target_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(
    columns: Mapping[str, Iterable], schema: pa.Schema
) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in schema.names], schema=schema
    )


def apply_text_udf(
    func: Callable[..., Mapping], schema_ddl: str, *columns: Column | str
) -> Column:
    """Compute a struct column by applying ``func`` as an Arrow UDF. The first input column must be the text.

    ``func`` takes Arrow arrays and returns one value per row for each field in ``schema_ddl``.
    """
    schema = _ddl_to_arrow_schema(schema_ddl)

    def apply(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*[array[row_slice] for array in arrays])
            for row_slice in slice_by_bytes(arrays[0])
        )
        return pa.concat_arrays(
            [_to_record_batch(result, schema).to_struct_array() for result in results]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and run it twice.
    return F.arrow_udf(apply, schema_ddl).asNondeterministic()(*columns)


def flat_map_texts(
    df: DataFrame,
    func: Callable[..., Mapping],
    schema_ddl: str,
    target_bytes: int = SUB_BATCH_BYTES,
) -> DataFrame:
    """Map each sub-batch, sized by its ``text`` column, to any number of rows matching ``schema_ddl``."""
    schema = _ddl_to_arrow_schema(schema_ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], target_bytes):
                yield _to_record_batch(func(batch[row_slice]), schema)

    return df.mapInArrow(apply, schema_ddl)


def build_list_array(
    row_indices: np.ndarray, num_rows: int, values: pa.Array | Mapping[str, Iterable]
) -> pa.Array:
    """Group values, or structs given as a mapping of fields, into one list per row. ``row_indices`` must be sorted."""
    if isinstance(values, Mapping):
        values = pa.record_batch(values).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)), values
    )


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct: Column, onto: str = "*") -> DataFrame:
    """Select ``onto`` and add the struct's fields as top-level columns, replacing columns of the same name."""
    temp_col = temp_column_name()
    nested_df = df.select(onto, struct.alias(temp_col))
    return nested_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in nested_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definitions, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def materialize_step(df: DataFrame, label: str, bulky: bool = False) -> DataFrame:
    """Materialize a step and clean up its shuffle files, so a long job keeps only one step's shuffles on disk.

    Set ``bulky`` to compress a large table with Zstandard, since it shares disk space with all later shuffles.
    """
    conf = df.sparkSession.conf
    overrides = {SHUFFLE_CLEANUP_CONF: "true"} | (
        {PARQUET_CODEC_CONF: "zstd"} if bulky else {}
    )
    with ExitStack() as stack:
        for name, value in overrides.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return materialize(df, label)


def exclude_doc_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Anti-join the documents on ``doc_id`` against the single-column ``ids_df``, preserving column order."""
    join_key = temp_column_name()
    return docs_df.join(
        ids_df.toDF(join_key), F.col("doc_id") == F.col(join_key), "left_anti"
    )


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, dropping rows where it is null.

    Among duplicates, keep the row with the greatest text, breaking ties by the greatest values in the other
    columns. Only the IDs are shuffled to detect duplicates.
    """
    docs_df = docs_df.where(F.col("doc_id").isNotNull())
    duplicate_ids_df = materialize_step(
        docs_df.groupBy("doc_id").count().where("count > 1").select("doc_id"),
        "repeated-ids",
    )
    if duplicate_ids_df.isEmpty():
        return docs_df
    duplicates_df = docs_df.select("doc_id", F.struct("*").alias("row")).join(
        duplicate_ids_df, "doc_id", "left_semi"
    )
    max_row = F.max_by("row", F.struct("row.text", F.col("row").cast("string")))
    deduplicated_df = (
        duplicates_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
    )
    return exclude_doc_ids(docs_df, duplicate_ids_df).union(deduplicated_df)
