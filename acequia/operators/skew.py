"""Skew-aware joins and running totals that stay parallel when one key dominates a table.

Skew is detected by hashing keys into a fixed number of slots and counting the rows per slot. This takes one narrow
scan with minimal shuffle, and the result has a bounded size. A slot is *skewed* if it exceeds the target row count
per task; the operators here use the standard plan unless such a slot exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from acequia.functions.text import all_of, column
from acequia.runtime import compute_scalar, get_shuffle_partitions, checkpoint_df

NUM_HASH_SLOTS = 65_536
MIN_TASK_ROWS = 100_000
BROADCAST_BYTES = 32 * 1024 * 1024

# Salts are hash-partitioned across tasks, so many small splits are needed to balance the load.
SALTS_PER_SPLIT = 16


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns."""
    return F.xxhash64(*map(column, keys))


def _slot(keys: Sequence[str]) -> Column:
    return F.pmod(key_hash(keys), F.lit(NUM_HASH_SLOTS))


def find_skewed_slots(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the skewed hash slots with their split counts (``_ways``), or None if there is no skew."""
    slot_counts = checkpoint_df(df.groupBy(_slot(keys).alias("_slot")).count())
    total_rows, max_slot_rows = compute_scalar(
        slot_counts, F.struct(F.sum("count"), F.max("count"))
    )
    # Cap the task count, or even an average-sized slot would be flagged as skewed.
    num_tasks = min(get_shuffle_partitions(df.sparkSession), NUM_HASH_SLOTS // 4)
    rows_per_task = max(MIN_TASK_ROWS, (total_rows or 0) // num_tasks)
    if (max_slot_rows or 0) <= rows_per_task:
        return None
    num_splits = F.ceil(SALTS_PER_SPLIT * F.col("count") / rows_per_task).alias("_ways")
    return slot_counts.filter(F.col("count") > rows_per_task).select(
        "_slot", num_splits
    )


def _add_split_counts(
    df: DataFrame, keys: Sequence[str], skewed_slots: DataFrame
) -> DataFrame:
    # Safe to broadcast: there are at most NUM_HASH_SLOTS rows.
    joined = df.withColumn("_slot", _slot(keys)).join(
        F.broadcast(skewed_slots), "_slot", "left"
    )
    return joined.drop("_slot").fillna({"_ways": 1})


def split_crowded(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups that fit in one task and potentially skewed groups (None if there are none)."""
    skewed_slots = find_skewed_slots(df, keys)
    if skewed_slots is None:
        return df, None
    with_splits = _add_split_counts(df, keys, skewed_slots)
    return with_splits.filter("_ways = 1").drop("_ways"), with_splits.filter(
        "_ways > 1"
    ).drop("_ways")


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a shuffle join that salts skewed keys across tasks and replicates their lookup rows.

    The salt is a hash of the row and its partition ID. This also spreads exact duplicates, while staying
    deterministic when a task is retried.
    """
    skewed_slots = find_skewed_slots(df, keys)
    if skewed_slots is None:
        return df.join(lookup, list(keys), how)
    hashable_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, MapType)
    ]
    hashed = df.withColumn(
        "_salt", F.xxhash64(key_hash(hashable_columns), F.spark_partition_id())
    )
    salted = _add_split_counts(hashed, keys, skewed_slots).withColumn(
        "_salt", F.pmod("_salt", "_ways")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
    replicated = _add_split_counts(lookup, keys, skewed_slots).withColumn(
        "_salt", all_salts
    )
    return (
        salted.drop("_ways")
        .join(replicated.drop("_ways"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def fits_broadcast(df: DataFrame) -> Column:
    """Return an aggregate expression that checks whether ``df`` is small enough to broadcast."""
    variable_width_types = (StringType, BinaryType, ArrayType, MapType, StructType)
    lengths = [
        F.coalesce(F.octet_length(column(field.name).cast("string")), F.lit(0))
        for field in df.schema
        if isinstance(field.dataType, variable_width_types)
    ]
    row_bytes = sum(lengths, F.lit(16 * len(df.columns)).cast("bigint"))
    return F.coalesce(F.sum(row_bytes), F.lit(0)) <= BROADCAST_BYTES


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table, using a broadcast join if its measured size allows and a salted join otherwise.

    ``how`` is left, inner, left_semi or left_anti. Null keys never match. The salted join scans ``df``
    twice, so checkpoint it first if it is expensive to compute.
    """
    # Equal keys of different types would hash to different slots.
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"The join keys {', '.join(keys)} must have the same types on both sides"
        )
    lookup = checkpoint_df(lookup)
    if compute_scalar(lookup, fits_broadcast(lookup)):
        joined = df.join(F.broadcast(lookup), list(keys), how)
    else:
        joined = salted_join(df, lookup, keys, how)
    added_columns = [name for name in joined.columns if name not in df.columns]
    return joined.select(*map(column, [*df.columns, *added_columns]))


def _add_window_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, measures: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums = {
        f"{name}_before": F.coalesce(F.sum(name).over(preceding_frame), F.lit(0))
        for name in measures
    }
    return df.withColumns(
        prefix_sums
        | {f"{name}_total": F.sum(name).over(full_frame) for name in measures}
    )


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_before`` (sum of the group's preceding rows) and ``<measure>_total`` for each measure.

    A window function processes each group in a single task. If a group is too large for that, or is the whole table,
    the rows are range-partitioned; each partition is summed independently, then offset by the preceding partitions.
    """
    df = checkpoint_df(df)
    if keys and (df.count() <= MIN_TASK_ROWS or find_skewed_slots(df, keys) is None):
        return _add_window_totals(df, keys, order_by, measures)

    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = checkpoint_df(
        df.repartitionByRange(num_partitions, *keys, order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_sums = partitioned.groupBy(*keys, "_slice").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    offsets = _add_window_totals(
        partition_sums.withColumn("_one", F.lit(1)), keys, "_slice", [*measures, "_one"]
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    offsets = F.broadcast(offsets.filter("_one_total > 1")).alias("offset")

    repartitioned = partitioned.repartitionById(num_partitions, "_slice")
    local_totals = _add_window_totals(
        repartitioned, [*keys, "_slice"], order_by, measures
    ).alias("local")
    join_condition = all_of(
        F.col(f"local.{key}").eqNullSafe(F.col(f"offset.{key}"))
        for key in [*keys, "_slice"]
    )
    totals = []
    for name in measures:
        before_col = f"{name}_before"
        total_col = f"{name}_total"
        totals.append(
            (
                F.col(f"local.{before_col}")
                + F.coalesce(f"offset.{before_col}", F.lit(0))
            ).alias(before_col)
        )
        totals.append(
            F.coalesce(f"offset.{total_col}", f"local.{total_col}").alias(total_col)
        )
    return local_totals.join(offsets, join_condition, "left").select(
        *[f"local.{name}" for name in df.columns], *totals
    )
