"""Bloom filter prefiltering, which lets rows skip a shuffle when their key cannot match another row's.

The Bloom filter of key hashes is stored as a table of at most ``WORDS`` 64-bit words, so it can always be
broadcast. It matches every row that has one of its keys, plus a few false positives. Matching rows must therefore
still be compared on their actual keys; a hash collision or a saturated filter affects run time but not results.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acequia.functions.text import column
from acequia.operators import skew
from acequia.runtime import checkpoint_df

WORDS = 1024 * 1024

# Up to this many tasks' worth of rows, shuffling a table is faster than the extra passes needed to prefilter it.
SMALL_TABLE_TASKS = 4

# A task buffers about this many hashes at a time, regardless of how many rows it reads.
HELD_HASHES = 1024 * 1024

# Hashes are 40 bits to limit shuffle size. The low bits select a word; the high bits select three bits within it.
_HASH_BITS = 40
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_sieve_hash, {_HASH_BITS - 6 * n}) & 63))"
    for n in (1, 2, 3)
)

# All hashes in a bucket share their lowest bits, so only the remaining 32 bits are shuffled.
_BUCKET_BITS = _HASH_BITS - 32
_MIN_BUCKETS = 1 << _BUCKET_BITS


def _exceeds_prefilter_threshold(row_count: int) -> bool:
    return row_count > SMALL_TABLE_TASKS * skew.MIN_TASK_ROWS


def is_large(df: DataFrame) -> bool:
    """Return whether a table has enough rows to benefit from prefiltering."""
    return _exceeds_prefilter_threshold(df.count())


def _hash(df: DataFrame, keys: Sequence[str]) -> Column:
    # Skip maps and collated strings, since equal values can have different binary representations.
    hashable_keys = [
        name
        for name, dtype in df.select(*map(column, keys)).dtypes
        if not re.search("map<|collate", dtype)
    ]
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(0), *map(column, hashable_keys)), 64 - _HASH_BITS
    ).alias("_sieve_hash")


def _iter_hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch["_sieve_hash"].to_numpy())
        if (row_count := row_count + len(batch)) >= HELD_HASHES:
            yield np.concatenate(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield np.concatenate(buffer)


def _bucket_hashes(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's hashes as one list per bucket, keeping at most the two copies needed to detect a duplicate."""
    for hashes in _iter_hash_chunks(batches):
        packed, counts = np.unique(
            (hashes % buckets) << 32 | hashes >> _BUCKET_BITS, return_counts=True
        )
        packed = packed.repeat(np.minimum(counts, 2))
        offsets = np.flatnonzero(np.diff(packed >> 32, prepend=-1))
        lists = pa.ListArray.from_arrays(
            np.append(offsets, len(packed)), packed.astype(np.int32)
        )
        yield pa.record_batch({"bucket": packed[offsets] >> 32, "hashes": lists})


def _find_bucket_duplicates(lists: pa.Table) -> pa.Table:
    high_bits, counts = np.unique(
        lists["hashes"].combine_chunks().flatten().to_numpy().view(np.uint32),
        return_counts=True,
    )
    low_bits = lists["bucket"][0].as_py() % _MIN_BUCKETS
    return pa.table(
        {
            "_sieve_hash": high_bits[counts > 1].astype(np.int64) << _BUCKET_BITS
            | low_bits
        }
    )


def _find_duplicate_hashes(hashes: DataFrame, row_count: int) -> DataFrame:
    """Return the hashes that occur more than once in a table of ``row_count`` rows.

    Nearly all hashes are distinct, so grouping by hash would hold an entry for every row of a task on both sides of
    the shuffle. Instead they are partitioned into buckets, whose number grows with the table, and counted per bucket.
    """
    buckets = _MIN_BUCKETS * math.ceil(row_count / (_MIN_BUCKETS * HELD_HASHES))
    bucketed_df = hashes.mapInArrow(
        partial(_bucket_hashes, buckets), "bucket long, hashes array<int>"
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        _find_bucket_duplicates, "_sieve_hash long"
    )


def _build_bloom_filter(hashes: DataFrame) -> DataFrame:
    grouped = hashes.groupBy((F.col("_sieve_hash") % WORDS).alias("_word"))
    return grouped.agg(F.bit_or(F.expr(_MASK)).alias("_bits"))


def _split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows whose key is definitely not in the Bloom filter, and the rows whose key might be."""
    join_condition = F.col("_sieve_hash") % WORDS == F.col("_word")
    joined_df = df.select("*", _hash(df, keys)).join(
        F.broadcast(bloom_df), join_condition, "left"
    )
    might_contain = F.expr(f"(({_MASK}) & ~coalesce(_bits, 0L)) = 0")
    columns = [*map(column, df.columns)]
    return joined_df.filter(~might_contain).select(*columns), joined_df.filter(
        might_contain
    ).select(*columns)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], reread: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is definitely unique and duplicate candidates. Null keys compare equal.

    Only hashes are shuffled. For a small table, all rows are candidates. ``df`` is read several times, so persist it
    first if it is expensive. Set ``reread`` to checkpoint the Bloom filter when the results feed more than one action.
    """
    if not _exceeds_prefilter_threshold(row_count := df.count()):
        return df.limit(0), df
    bloom_df = _build_bloom_filter(
        _find_duplicate_hashes(df.select(_hash(df, keys)), row_count)
    )
    return _split_by_bloom_filter(
        df, keys, checkpoint_df(bloom_df) if reread else bloom_df
    )


def split_join_candidates(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is definitely not in ``lookup_df`` and join candidates.

    For a small table, all rows are candidates.
    """
    # Equal keys of different types have different hashes.
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes or not is_large(df):
        return df.limit(0), df
    return _split_by_bloom_filter(
        df, keys, _build_bloom_filter(lookup_df.select(_hash(lookup_df, keys)))
    )
