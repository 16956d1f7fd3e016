"""Seed extension and span removal, shared by substring and suffix-array deduplication.

A *window* is ``min_words`` consecutive words. Its *minimiser* is its n-gram of ``seed_words`` words with the lowest
hash. The minimiser depends only on the window's words, so all copies of a window select the same one. Adjacent
windows usually share a minimiser, so few positions are sampled.

A *seed* pairs a later occurrence of a minimiser (``doc_id``, ``pos``) with the earliest (``source_id``,
``source_pos``), and is extended in both directions by comparing the actual words. Comparing only with the earliest
occurrence keeps the cost linear regardless of n-gram frequency, but would miss a window that two later occurrences
share and the earliest does not. So if a seed is ``contested`` (its n-gram may occur three or more times), its windows
left unmatched by the extension are paired in a second pass, keyed on the whole window. Together, the two passes find
every repeated window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from acequia.llm.corpus import (
    build_list_array,
    flat_map_texts,
    apply_text_udf,
    materialize_step,
    temp_column_name,
    expand_struct,
)
from acequia.llm.words import TokenizedTexts, coverage_mask, merge_ranges
from acequia.operators.skew import salted_join

# Seeds that fall in the same pair of document blocks share one pair of excerpts.
BLOCK_WORDS = 512

SPAN_SCHEMA = "start int, end int, source_id long, source_start int"
REMOVAL_SCHEMA = (
    f"text string, n_words long, n_removed long, spans array<struct<{SPAN_SCHEMA}>>"
)

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class SamplingConfig:
    """Minimiser sampling parameters: the minimum repeat length and the seed n-gram length, both in words."""

    min_words: int
    seed_words: int

    def __post_init__(self):
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError(
                "A seed needs at least one word and no more than the shortest repeat"
            )

    @property
    def margin(self) -> int:
        """Maximum number of words a window can extend beyond its minimiser."""
        return self.min_words - self.seed_words

    def choices(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of all windows and of their minimisers. Ties go to the leftmost n-gram."""
        rolling_min = tokens.window_hashes(
            self.seed_words
        ) & ~_POSITION_MASK | np.arange(len(tokens), dtype=np.uint64)
        width = 1
        while width <= self.margin:
            step = min(width, self.margin + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        window_starts = tokens.windows(self.min_words)
        return window_starts, (rolling_min[window_starts] & _POSITION_MASK).astype(
            np.int64
        )

    def minimisers(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the distinct minimiser positions in ascending order."""
        _, positions = self.choices(tokens)
        return positions[np.diff(positions, prepend=-1) != 0]


def _chain_seeds(seeds: DataFrame, sampling: SamplingConfig) -> DataFrame:
    """Group nearby seeds with the same source into chains, with the word range their windows cover in each document."""

    def covered_range(pos_col: str, alias: str):
        low = F.greatest(F.min(pos_col) - sampling.margin, F.lit(0))
        return F.struct(
            low.alias("low"), (F.max(pos_col) + sampling.min_words).alias("high")
        ).alias(alias)

    block_keys = [
        F.floor(F.col(pos_col) / BLOCK_WORDS) for pos_col in ("pos", "source_pos")
    ]
    sorted_seeds = F.sort_array(
        F.collect_list(F.struct("pos", "source_pos", "contested"))
    ).alias("seeds")
    chains = seeds.groupBy("doc_id", "source_id", *block_keys).agg(
        sorted_seeds,
        covered_range("pos", "range"),
        covered_range("source_pos", "source_range"),
    )
    return chains.select("doc_id", "range", "source_id", "source_range", "seeds")


def _extract_excerpts(batch: pa.RecordBatch) -> dict:
    tokens = TokenizedTexts(batch["text"])
    row_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
    ranges, is_source = batch["wanted"].flatten().flatten()
    low, high = (bound.to_numpy() for bound in ranges.flatten())
    starts = tokens.starts[tokens.first[row_indices] + low]
    ends = tokens.ends[
        tokens.first[row_indices] + np.minimum(high, tokens.counts[row_indices]) - 1
    ]
    excerpts = [
        tokens.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "range": ranges,
        "text": excerpts,
        "is_source": is_source,
    }


def _attach_excerpts(chains: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the text of both ranges to each chain, extracting shared excerpts once and never replicating full texts."""
    target_ranges = chains.select("doc_id", "range", F.lit(False).alias("is_source"))
    ranges = target_ranges.union(
        chains.select("source_id", "source_range", F.lit(True))
    ).distinct()
    # Ranges lie within a block, so the number of distinct ranges is bounded by the document length.
    ranges = ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct("range", "is_source")).alias("wanted")
    )
    docs_with_ranges = docs.select("doc_id", "text").join(
        materialize_step(ranges, "wanted-excerpts"), "doc_id"
    )
    schema = (
        "doc_id long, range struct<low int, high int>, text binary, is_source boolean"
    )
    excerpts = materialize_step(
        flat_map_texts(docs_with_ranges, _extract_excerpts, schema),
        "excerpts",
        bulky=True,
    )
    source_excerpts = (
        excerpts.filter("is_source")
        .drop("is_source")
        .toDF("source_id", "source_range", "source_text")
    )
    chains_with_source = salted_join(
        chains, source_excerpts, ["source_id", "source_range"], "inner"
    )
    return chains_with_source.join(
        excerpts.filter("NOT is_source").drop("is_source"), ["doc_id", "range"]
    )


def _match_lengths(
    codes: np.ndarray,
    target_idx: np.ndarray,
    source_idx: np.ndarray,
    limits: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive equal words from each pair of positions in direction ``step``, capped at ``limits``."""
    lengths = np.zeros(len(target_idx), np.int64)
    active, distance = np.flatnonzero(limits > 0), 0
    while len(active):
        active = active[
            codes[target_idx[active] + step * distance]
            == codes[source_idx[active] + step * distance]
        ]
        distance += 1
        lengths[active] = distance
        active = active[limits[active] > distance]
    return lengths


def _compute_window_digests(
    tokens: TokenizedTexts, window_starts: np.ndarray, length: int
) -> list[bytes]:
    hashes = tokens.hashes.tobytes()
    return [
        xxh3_128_digest(hashes[8 * start : 8 * (start + length)])
        for start in window_starts.tolist()
    ]


def _extend_chains(sampling: SamplingConfig, batch: pa.RecordBatch) -> dict:
    """Extend each chain's seeds into ``matches`` and return the unmatched windows of contested seeds as ``open``."""
    num_rows = len(batch)
    tokens = TokenizedTexts(pa.concat_arrays([batch["text"], batch["source_text"]]))
    low, source_low = (
        batch[name].field("low").to_numpy() for name in ("range", "source_range")
    )
    offsets = tokens.first[:num_rows] - low
    source_offsets = tokens.first[num_rows:-1] - source_low

    chain_idx = pc.list_parent_indices(batch["seeds"]).to_numpy()
    pos, source_pos, contested = (
        field.to_numpy(False) for field in batch["seeds"].flatten().flatten()
    )
    target_idx = offsets[chain_idx] + pos
    source_idx = source_offsets[chain_idx] + source_pos
    max_left = np.minimum(
        target_idx - tokens.first[chain_idx],
        source_idx - tokens.first[num_rows + chain_idx],
    )
    max_right = np.minimum(
        tokens.first[chain_idx + 1] - target_idx,
        tokens.first[num_rows + chain_idx + 1] - source_idx,
    )

    # Extension is capped at each seed's own windows; the next seed covers the rest of a longer match.
    codes = tokens.codes()
    starts = target_idx - _match_lengths(
        codes, target_idx - 1, source_idx - 1, np.minimum(max_left, sampling.margin), -1
    )
    ends = target_idx + _match_lengths(
        codes, target_idx, source_idx, np.minimum(max_right, sampling.min_words), 1
    )
    valid_idx = np.flatnonzero(ends - starts >= sampling.min_words)
    first_idx, merged_ends = merge_ranges(
        chain_idx[valid_idx], starts[valid_idx], ends[valid_idx]
    )
    seed_idx = valid_idx[first_idx]
    matches = {
        "start": starts[seed_idx] - offsets[chain_idx[seed_idx]],
        "end": merged_ends - offsets[chain_idx[seed_idx]],
        "source_id": batch["source_id"].take(chain_idx[seed_idx]),
        "source_start": (source_pos + starts - target_idx)[seed_idx],
    }

    window_starts, minimisers = sampling.choices(tokens)
    is_matched = coverage_mask(
        starts[valid_idx], ends[valid_idx] - sampling.min_words + 1, len(tokens)
    )
    unmatched = window_starts[
        np.isin(minimisers, target_idx[contested]) & ~is_matched[window_starts]
    ]
    open_windows = {
        "key": _compute_window_digests(tokens, unmatched, sampling.min_words),
        "pos": unmatched - offsets[tokens.owners[unmatched]],
    }
    return {
        "doc_id": batch["doc_id"],
        "matches": build_list_array(chain_idx[seed_idx], num_rows, matches),
        "open": build_list_array(tokens.owners[unmatched], num_rows, open_windows),
    }


def extend_seeds(
    docs: DataFrame,
    seeds: DataFrame,
    sampling: SamplingConfig,
    build_seeds: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return matches (``doc_id``, ``start``, ``end``, ``source_id``, ``source_start``) covering every repeated window.

    ``build_seeds`` converts rows of ``key``, ``doc_id`` and ``pos`` into seeds. It is called on the windows left
    unmatched by the extension, keyed by a 128-bit digest.
    """
    chains = _attach_excerpts(
        materialize_step(_chain_seeds(seeds, sampling), "seed-chains", bulky=True), docs
    )
    schema = f"doc_id long, matches array<struct<{SPAN_SCHEMA}>>, open array<struct<key binary, pos int>>"
    extended = materialize_step(
        flat_map_texts(chains, partial(_extend_chains, sampling), schema),
        "extended-seeds",
        bulky=True,
    )
    window_seeds = build_seeds(extended.select(F.inline("open"), "doc_id"))
    second_pass_matches = window_seeds.select(
        "doc_id", "pos", F.col("pos") + sampling.min_words, "source_id", "source_pos"
    )
    return extended.select("doc_id", F.inline("matches")).union(second_pass_matches)


def _remove_matches_in_batch(texts: pa.Array, matches: pa.Array) -> dict:
    tokens = TokenizedTexts(texts)
    row_indices = pc.list_parent_indices(matches).to_numpy()
    start, end, source_id, source_start = (
        field.to_numpy() for field in matches.flatten().flatten()
    )
    offsets = tokens.first[row_indices]
    first_idx, merged_ends = merge_ranges(row_indices, offsets + start, offsets + end)
    merged_starts = (offsets + start)[first_idx]
    spans = {
        "start": start[first_idx],
        "end": merged_ends - offsets[first_idx],
        "source_id": source_id[first_idx],
        "source_start": source_start[first_idx],
    }
    return {
        "text": tokens.cut_out(texts, merged_starts, merged_ends),
        "n_words": tokens.counts,
        "n_removed": np.bincount(
            row_indices[first_idx], merged_ends - merged_starts, len(texts)
        ),
        "spans": build_list_array(row_indices[first_idx], len(texts), spans),
    }


def remove_matches(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Merge each document's matches into maximal ``spans``, remove them from ``text``, and add word counts."""
    matches_col = temp_column_name()
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("start", "end", "source_id", "source_start"))
    ).alias(matches_col)
    joined = docs.join(
        materialize_step(
            matches.groupBy("doc_id").agg(sorted_matches), "matches", bulky=True
        ),
        "doc_id",
        "left",
    )
    return expand_struct(
        joined,
        apply_text_udf(_remove_matches_in_batch, REMOVAL_SCHEMA, "text", matches_col),
    ).drop(matches_col)
