"""Benchmark decontamination: find and remove text in training documents that overlaps benchmark items.

The items' normalized word windows (n-grams) are broadcast as a hash set. Every document window is looked up in
it, and each hit is verified against the item's words to rule out hash collisions. The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.llm.corpus import (
    build_list_array,
    apply_text_udf,
    materialize_step,
    broadcast_with_code,
    temp_column_name,
    expand_struct,
)
from acequia.llm.words import ALPHANUMERIC, TokenizedTexts, merge_ranges, concat_ranges
from acequia.operators.skew import add_running_totals
from acequia.runtime import compute_scalar
from acequia.sources.tables import read_table

WINDOW_WORDS = 10

# Maximum size of benchmark text per broadcast. The resulting hash set is about 10x larger.
SHARD_BYTES = 16 * 1024 * 1024

_SPANS_TYPE = "array<struct<start int, end int>>"
_OVERLAP_SCHEMA = f"text string, n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>"
_COMPARE_BATCH_SIZE = 50_000


def _windows_equal(
    left: TokenizedTexts,
    left_starts: np.ndarray,
    right: TokenizedTexts,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    is_equal = np.zeros(len(left_starts), bool)
    for offset in range(0, len(left_starts), _COMPARE_BATCH_SIZE):
        batch = slice(offset, offset + _COMPARE_BATCH_SIZE)
        is_equal[batch] = pc.equal(
            left.phrases(left_starts[batch], length),
            right.phrases(right_starts[batch], length),
        )
    return is_equal


class WindowSet:
    """Distinct benchmark windows of one length, sorted by hash and mapped to the items that contain them."""

    def __init__(self, items: TokenizedTexts, starts: np.ndarray, length: int):
        hashes = items.window_hashes(length)[starts]
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        is_new = np.append(True, hashes[1:] != hashes[:-1])
        hash_ties = np.flatnonzero(~is_new)
        is_new[hash_ties] = ~_windows_equal(
            items, starts[hash_ties], items, starts[hash_ties - 1], length
        )

        self.items, self.length = items, length
        self.hashes = hashes[is_new]
        self.starts = starts[is_new]
        self.holders = items.owners[starts]
        self.first_holder = np.append(np.flatnonzero(is_new), len(starts))
        # Prefilter on the leading hash bits to reject most windows without a binary search.
        self.shift = 64 - (8 * len(self.hashes)).bit_length()
        self.occupied = np.zeros(1 << 64 - self.shift, bool)
        self.occupied[self.hashes >> self.shift] = True

    def find(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of verified matches and the index of the benchmark window for each."""
        starts = tokens.windows(self.length)
        hashes = tokens.window_hashes(self.length)[starts]
        is_candidate = self.occupied[(hashes >> self.shift).view(np.int64)]
        starts = starts[is_candidate]
        hashes = hashes[is_candidate]
        lower_bounds = np.searchsorted(self.hashes, hashes)
        candidate_counts = np.searchsorted(self.hashes, hashes, "right") - lower_bounds
        starts = np.repeat(starts, candidate_counts)
        window_indices = concat_ranges(lower_bounds, candidate_counts)
        is_match = _windows_equal(
            tokens, starts, self.items, self.starts[window_indices], self.length
        )
        return starts[is_match], window_indices[is_match]

    def items_holding(self, window_indices: np.ndarray) -> np.ndarray:
        """Return the indices of the items that contain any of the given windows."""
        window_indices = np.unique(window_indices)
        offsets = self.first_holder[window_indices]
        return np.unique(
            self.holders[
                concat_ranges(offsets, self.first_holder[window_indices + 1] - offsets)
            ]
        )


class BenchmarkIndex:
    """Window index for benchmark items. An item with at least one word but shorter than a window is one window."""

    def __init__(self, items: pa.Table, window_words: int):
        tokens = TokenizedTexts(
            items["text"].combine_chunks(), ALPHANUMERIC, lower=True
        )
        starts_by_length = {
            length: tokens.first[:-1][tokens.counts == length]
            for length in range(1, window_words)
        }
        starts_by_length[window_words] = tokens.windows(window_words)
        self.sets = [
            WindowSet(tokens, starts, length)
            for length, starts in starts_by_length.items()
            if len(starts)
        ]
        self.item_ids = items["item_id"].to_pylist()


def _scan(
    index: Broadcast, texts: pa.Array, known_spans: pa.Array, known_items: pa.Array
) -> dict:
    """Match texts against one benchmark shard and merge the results with those of earlier shards."""
    tokens = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
    doc_offsets = tokens.first[pc.list_parent_indices(known_spans).to_numpy()]
    starts, ends = (
        doc_offsets + bound.to_numpy() for bound in known_spans.flatten().flatten()
    )
    item_ids = [set(ids or ()) for ids in known_items.to_pylist()]
    for window_set in index.value.sets:
        match_starts, window_indices = window_set.find(tokens)
        starts = np.append(starts, match_starts)
        ends = np.append(ends, match_starts + window_set.length)
        doc_indices, first_indices = np.unique(
            tokens.owners[match_starts], return_index=True
        )
        for doc_index, doc_windows in zip(
            doc_indices, np.split(window_indices, first_indices[1:])
        ):
            item_ids[doc_index].update(
                index.value.item_ids[item_index]
                for item_index in window_set.items_holding(doc_windows)
            )

    first_indices, ends = merge_ranges(tokens.owners[starts], starts, ends)
    starts = starts[first_indices]
    doc_indices = tokens.owners[starts]
    return {
        "text": tokens.cut_out(texts, starts, ends),
        "n_words": tokens.counts,
        "n_hit": np.bincount(doc_indices, ends - starts, len(texts)),
        "spans": build_list_array(
            doc_indices,
            len(texts),
            {
                "start": tokens.positions(starts),
                "end": ends - tokens.first[doc_indices],
            },
        ),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
    }


def _split_into_shards(
    benchmark_df: DataFrame, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield the benchmark items in shards of ``shard_bytes``, plus or minus one item."""
    items_df = (
        benchmark_df.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    sized_df = items_df.withColumn(
        "size", F.octet_length(F.concat_ws(" ", "item_id", "text"))
    )
    if (compute_scalar(sized_df, F.sum("size")) or 0) <= shard_bytes:
        yield items_df
        return
    cumulative_df = add_running_totals(
        sized_df.withColumn("rank", F.xxhash64("item_id", "text")), [], "rank", ["size"]
    )
    sharded_df = materialize_step(
        cumulative_df.select(
            "item_id", "text", F.expr(f"size_before div {shard_bytes} AS shard")
        ),
        "shards",
    )
    for (shard,) in sharded_df.select("shard").distinct().collect():
        yield sharded_df.filter(F.col("shard") == shard)


def remove_benchmark_spans(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove from ``text`` every word covered by a matching window of ``benchmark_df`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Matching is done
    on the original text. Adds ``n_words``, ``n_hit``, the matched ``spans`` (word offsets from ``start`` to
    ``end``, exclusive) and the distinct matched ``item_ids`` as sorted strings. Null or unmatched text is unchanged.

    Items with null text or no words match nothing. An item with a null ID still matches but is not listed, and
    duplicate IDs are listed once. A benchmark larger than ``shard_bytes`` takes one pass over the corpus per shard.
    """
    overlap_col = temp_column_name()
    annotated_df = docs_df.withColumn(
        overlap_col, F.lit(None).cast(f"struct<{_OVERLAP_SCHEMA}>")
    )
    for shard_number, shard_df in enumerate(
        _split_into_shards(benchmark_df, shard_bytes)
    ):
        if shard_number:
            annotated_df = materialize_step(
                annotated_df.withColumn(
                    overlap_col, F.col(overlap_col).dropFields("text")
                ),
                "benchmark-hits",
            )
        index = broadcast_with_code(
            docs_df.sparkSession, BenchmarkIndex(shard_df.toArrow(), window_words)
        )
        overlaps = apply_text_udf(
            partial(_scan, index),
            _OVERLAP_SCHEMA,
            "text",
            f"{overlap_col}.spans",
            f"{overlap_col}.item_ids",
        )
        annotated_df = annotated_df.withColumn(overlap_col, overlaps)
    return expand_struct(annotated_df, F.col(overlap_col)).drop(overlap_col)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which ``remove_benchmark_spans`` finds a match, leaving the columns unchanged."""
    nested_df = docs_df.select("text", F.struct("*").alias("row"))
    return (
        remove_benchmark_spans(nested_df, benchmark_df, window_words)
        .filter("n_hit = 0")
        .select("row.*")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched item count and a hash of the item IDs."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_benchmark_spans(
        docs_df, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
