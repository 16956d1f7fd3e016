"""Deterministic deduplication. Null keys compare as equal."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.functions.text import column
from acequia.operators.sieve import split_duplicate_candidates
from acequia.operators.skew import join_lookup, key_hash


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimized for sort-based aggregation over strings or structs.

    Grouping by a key hash first lets the sort compare one number instead of several similar strings.
    """
    hashed_df = df.withColumn("_hash", key_hash(keys))
    return hashed_df.groupBy("_hash", *map(column, keys)).agg(*aggregates).drop("_hash")


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **totals: Column,
) -> DataFrame:
    """Deduplicate by key, keeping the entire row that sorts first by ``order_by``.

    ``totals`` are aggregates over all rows of the key; they add or replace columns. Partial aggregation
    reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in totals
    ]
    first_row = F.min_by(
        F.struct(*map(column, value_cols)), F.struct(*map(column, order_by))
    ).alias("_first")
    grouped_df = aggregate_by(
        df, keys, first_row, *[total.alias(name) for name, total in totals.items()]
    )
    output_cols = dict.fromkeys([*df.columns, *totals])
    return grouped_df.select(
        *[
            F.col("_first")[name].alias(name) if name in value_cols else column(name)
            for name in output_cols
        ]
    )


@dataclass(frozen=True)
class DedupeSpec:
    """Arguments for ``keep_first`` as SQL expressions, so that they can be persisted with a table.

    The spec must be associative: applying it to subsets and then to their results must match a single pass.
    """

    keys: list[str]
    order: list[str] = field(default_factory=list)
    totals: dict[str, str] = field(default_factory=dict)

    def __call__(self, df: DataFrame) -> DataFrame:
        totals = {name: F.expr(total) for name, total in self.totals.items()}
        return keep_first(
            df,
            self.keys,
            [F.expr(sort_expr) for sort_expr in self.order or ["true"]],
            **totals,
        )


def deduplicate_by_max(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    materialized: bool = False,
) -> DataFrame:
    """Return one row per key with the maximum of each column. Values may come from different input rows.

    A ``materialized`` input is scanned several times so that rows with a unique key can skip the shuffle.
    """
    unique_df, candidates_df = (
        split_duplicate_candidates(df, keys) if materialized else (df.limit(0), df)
    )
    merged_df = aggregate_by(
        candidates_df, keys, *[F.max(name).alias(name) for name in value_cols]
    )
    return merged_df.union(unique_df.select(*map(column, keys), *value_cols))


def repeated_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return rows after each key's first occurrence, with ``first_<order_col>`` and the key's row count as ``copies``.

    Rows with a unique key are not shuffled. The input is scanned more than once; materialize it if it is expensive.
    """
    _, candidates_df = split_duplicate_candidates(df, keys, reread=True)
    keyed_df = candidates_df.withColumn("_key", F.struct(*map(column, keys)))
    first_col = f"first_{order_col}"
    key_stats_df = candidates_df.groupBy(*map(column, keys)).agg(
        F.min(order_col).alias(first_col), F.count("*").alias("copies")
    )
    duplicate_keys_df = key_stats_df.filter("copies > 1").select(
        F.struct(*map(column, keys)).alias("_key"), first_col, "copies"
    )
    return (
        join_lookup(keyed_df, duplicate_keys_df, ["_key"], "inner")
        .filter(F.col(order_col) > F.col(first_col))
        .drop("_key")
    )
