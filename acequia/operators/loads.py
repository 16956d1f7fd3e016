"""Incremental load operators that merge a batch into a stored table. Existing keys are never deleted."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acequia.functions.text import all_of
from acequia.operators.cleaning import union_all
from acequia.operators.dedupe import keep_first
from acequia.operators.sieve import split_duplicate_candidates
from acequia.operators.skew import key_hash

ID_LANES = 65_536


def require_primary_key(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the batch with a lazy assertion that fails the job on null or duplicate keys."""
    unique_df, candidates_df = split_duplicate_candidates(batch, keys)
    counted_df = keep_first(
        candidates_df, keys, [F.lit(0)], _copies=F.count("*")
    ).union(unique_df.withColumn("_copies", F.lit(1)))
    is_valid = (F.col("_copies") == 1) & all_of(F.col(key).isNotNull() for key in keys)
    message = F.concat(
        F.lit("Null or repeated key in batch: "), F.to_json(F.struct(*keys))
    )
    return counted_df.filter(F.assert_true(is_valid, message).isNull()).drop("_copies")


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
    check_keys: bool = True,
) -> DataFrame:
    """Insert rows with new keys and overwrite matched rows, even with null values.

    Columns in ``preserve`` keep their stored value and are null for new keys. Disable ``check_keys`` for
    a batch that is already grouped by its key.
    """
    batch = (require_primary_key(batch, keys) if check_keys else batch).drop(*preserve)
    update_cols = [name for name in batch.columns if name not in keys]
    merged_df = stored.join(
        batch.select(*keys, F.struct(*update_cols).alias("_new")), list(keys), "full"
    )
    new_values = F.col("_new")
    update_exprs = {
        name: F.when(new_values.isNotNull(), new_values[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return merged_df.withColumns(update_exprs).select(*stored.columns)


def find_new_rows(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the first row by ``order_by`` for each batch key that is not in the stored table."""
    return (
        keep_first(batch, keys, order_by)
        .join(stored, list(keys), "left_anti")
        .select(*batch.columns)
    )


def insert_if_absent(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Append one row for each new key in the batch, leaving stored rows unchanged."""
    return stored.unionByName(find_new_rows(stored, batch, keys, order_by))


def assign_surrogate_ids(
    df: DataFrame, keys: Sequence[str], earlier_rows: int = 0
) -> DataFrame:
    """Add a non-contiguous surrogate ``id``, greater than any this function assigned to ``earlier_rows`` prior rows.

    Keys must be unique. They are hashed into buckets that are numbered independently and interleaved. An id
    depends only on the set of keys, so it is stable across repartitioning and task retries.
    """
    bucketed_df = df.withColumn("_lane", F.pmod(key_hash(keys), F.lit(ID_LANES)))
    row_offset = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("bigint")
        - 1
        + earlier_rows
    )
    return bucketed_df.select(
        (row_offset * ID_LANES + F.col("_lane") + 1).alias("id"), *df.columns
    )


def distinct_keys(tables: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys across all tables."""
    return union_all(table.select(*keys) for table in tables).distinct()


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child keys missing from the parent, with their row count as ``orphan_rows``. Null keys are ignored."""
    counts_df = (
        child.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("orphan_rows"))
    )
    return counts_df.join(parent, list(keys), "left_anti")


def find_missing_parent_keys(
    parent: DataFrame, children: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null child keys that must be added to the parent for referential integrity."""
    return distinct_keys(children, keys).dropna().join(parent, list(keys), "left_anti")
