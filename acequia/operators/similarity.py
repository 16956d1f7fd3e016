"""Exact edit-distance joins that use blocking to avoid all-pairs comparison in large groups.

Only strings that share a *block* are compared, and block size is capped. The initial blocks hold strings of the
same group and similar length. An oversized block is split by segment: if a string is partitioned into
``max_edits + 1`` segments, at least one appears unedited and at nearly the same position in any match (Li, Deng,
Wang and Feng, "Pass-Join", 2011), so each segment is the key of a smaller block. Company names share long common
phrases, so some blocks stay oversized. In those, the remainder of the string is segmented again, which also loses
no pairs. A block that cannot be segmented further is tiled: its strings are hashed into bands, and each pair of
bands forms a block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acequia.operators.cleaning import union_all
from acequia.operators.skew import join_lookup
from acequia.runtime import materialize, checkpoint_df

MAX_BLOCK_TEXTS = 4096

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def _block_by_segment(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Assign each string to one block per segment, and remove that segment from its ``rest`` column.

    A string is segmented as if it were ``slack`` characters shorter, at every shift that ``max_edits`` allows. A row
    with no slack and no shift is an ``anchor`` of its block; all rows in a block are compared with its anchors.
    """
    segment = F.col("segment")
    slack = F.col("slack")
    remainder = F.col("rest")
    edits_after = max_edits - segment
    shifts = F.sequence(
        F.greatest(-segment, slack - edits_after), F.least(segment, slack + edits_after)
    )
    anchor_length = F.length(remainder) - slack
    start, end = (
        F.floor(anchor_length * boundary / (max_edits + 1)) + F.col("shift")
        for boundary in (segment, segment + 1)
    )
    updated_cols = {
        "block": F.xxhash64(
            "block", anchor_length, segment, F.substr(remainder, start + 1, end - start)
        ),
        "rest": F.concat(F.left(remainder, start), F.substr(remainder, end + 1)),
        "anchor": F.col("anchor") & (F.col("shift") == 0),
    }
    return (
        texts_df.withColumn("segment", F.explode(F.lit(list(range(max_edits + 1)))))
        .withColumn("shift", F.explode(shifts))
        .where((anchor_length >= 0) & (start >= 0) & (end <= F.length(remainder)))
        .withColumns(updated_cols)
        .drop("segment", "shift")
    )


def _find_oversized_blocks(blocked_df: DataFrame, max_edits: int) -> DataFrame:
    block_stats_df = blocked_df.groupBy("block").agg(
        F.count("*").alias("members"),
        F.count_if("anchor").alias("anchors"),
        F.max(F.length("rest") - F.col("slack")).alias("size"),
    )
    # Anchors with at most max_edits characters left all match each other, so further segmenting cannot help.
    can_shrink = (F.col("size") > max_edits).alias("can_shrink")
    return block_stats_df.where(F.col("members") > MAX_BLOCK_TEXTS).select(
        "block", "members", "anchors", can_shrink
    )


def _assign_tiles(texts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash each string to a band and replicate it to every tile (pair of bands) that includes that band.

    The band count is derived from the block's ``members``, so that tiles average half of ``MAX_BLOCK_TEXTS``.
    """
    num_bands = F.ceil(4 * F.col("members") / MAX_BLOCK_TEXTS)
    band = F.pmod(F.xxhash64("block", "text"), num_bands)
    deduplicated_df = texts_df.groupBy("block", "members", *keys, "text").agg(
        F.bool_or("anchor").alias("anchor")
    )
    replicated_df = deduplicated_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_bands - 1))
    )
    tile_id = F.xxhash64("block", F.least(band, "other"), F.greatest(band, "other"))
    return replicated_df.withColumns(
        {"block": tile_id, "rest": F.lit(""), "slack": F.lit(0)}
    )


def _parity_bitmask(features: np.ndarray, word_index: int) -> np.ndarray:
    """Return a 64-bit mask per row, with a bit set for each of the word's features that occurs an odd number of times."""
    return np.bitwise_xor.reduce(
        (features // 64 == word_index) << (features % 64), axis=1
    )


def _find_candidate_pairs(
    texts: np.ndarray, is_anchor: np.ndarray, max_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair a block's anchors with the strings whose parity signatures allow a match. There are no false negatives.

    One edit changes the parity of at most two characters and at most four bigrams.
    """
    width = max(map(len, texts)) + 1
    code_points = (
        texts.astype(f"U{width}")
        .view(np.uint32)
        .reshape(len(texts), width)
        .astype(np.uint64)
    )
    char_masks = _parity_bitmask(code_points % 64, 0)
    left_idx, right_idx = np.nonzero(
        np.bitwise_count(char_masks[is_anchor, None] ^ char_masks) <= 2 * max_edits
    )
    left_idx = np.flatnonzero(is_anchor)[left_idx]
    is_unique_pair = (left_idx < right_idx) | ~is_anchor[right_idx]
    left_idx, right_idx = left_idx[is_unique_pair], right_idx[is_unique_pair]
    if len(left_idx):
        bigram_hashes = (
            code_points[:, :-1] * 0x110000 + code_points[:, 1:]
        ) * GOLDEN_RATIO_64 >> 56
        bigram_masks = [
            _parity_bitmask(bigram_hashes, word_index) for word_index in range(4)
        ]
        is_candidate = (
            sum(
                np.bitwise_count(bits[left_idx] ^ bits[right_idx]).astype(int)
                for bits in bigram_masks
            )
            <= 4 * max_edits
        )
        left_idx, right_idx = left_idx[is_candidate], right_idx[is_candidate]
    return texts[left_idx], texts[right_idx]


def _compare_within_blocks(
    blocked_df: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    members = F.collect_list(F.struct("text", "anchor")).alias("members")
    blocks_df = blocked_df.groupBy("block", *keys).agg(members)
    blocks_df = blocks_df.where((F.size("members") > 1) & F.array_max("members.anchor"))

    @F.pandas_udf("a array<string>, b array<string>")
    def find_candidates(texts: pd.Series, is_anchor: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [
                _find_candidate_pairs(*block, max_edits)
                for block in zip(texts, is_anchor)
            ],
            columns=["a", "b"],
        )

    candidates_df = blocks_df.select(
        *keys, find_candidates("members.text", "members.anchor").alias("found")
    )
    pairs_df = candidates_df.select(*keys, F.inline(F.arrays_zip("found.a", "found.b")))
    return pairs_df.select(
        *keys,
        F.least("a", "b").alias("a"),
        F.greatest("a", "b").alias("b"),
        F.levenshtein("a", "b", max_edits).alias("edits"),
    ).where("edits > 0")


def bounded_blocks(
    texts_df: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Assign distinct strings to blocks of at most ``MAX_BLOCK_TEXTS`` rows, so that every similar pair shares one."""
    block_key = F.xxhash64(*keys, F.length("text") - F.col("slack"))
    blocked_df = texts_df.withColumn(
        "slack", F.explode(F.lit(list(range(max_edits + 1))))
    ).withColumns(
        {"block": block_key, "rest": F.col("text"), "anchor": F.col("slack") == 0}
    )
    bounded_dfs, columns = [], blocked_df.columns
    while not (
        oversized_df := checkpoint_df(_find_oversized_blocks(blocked_df, max_edits))
    ).isEmpty():
        flagged_df = materialize(
            join_lookup(blocked_df, oversized_df, ["block"]), "blocks"
        )
        bounded_dfs.append(flagged_df.where("anchors is null").select(*columns))
        segmented_df = _block_by_segment(
            flagged_df.where("anchors > 0 and can_shrink"), max_edits
        )
        tiled_df = _assign_tiles(
            flagged_df.where("anchors > 0 and not can_shrink"), keys
        )
        blocked_df = segmented_df.select(*columns).union(tiled_df.select(*columns))
    return union_all([*bounded_dfs, blocked_df])


def find_similar_pairs(
    df: DataFrame, keys: Sequence[str], text: str, max_edits: int = 2
) -> DataFrame:
    """Return each group's string pairs ``a`` < ``b`` whose Levenshtein distance, ``edits``, is at most ``max_edits``."""
    texts_df = checkpoint_df(
        df.select(*keys, F.col(text).alias("text")).dropna().distinct()
    )
    return _compare_within_blocks(
        bounded_blocks(texts_df, keys, max_edits), keys, max_edits
    ).distinct()


def match_to_vocabulary(
    texts_df: DataFrame, vocabulary_df: DataFrame, max_edits: int
) -> DataFrame:
    """Fuzzy-match a column of strings to vocabulary words within ``max_edits``, returning ``text``, ``word``, ``edits``.

    Vocabulary words are the anchors. A string may be shorter than its matching word, so its slack can be negative.
    """
    initial_cols = {"block": F.lit(0), "rest": F.col("text"), "anchor": F.lit(True)}
    words_df = _block_by_segment(
        vocabulary_df.toDF("text").withColumns({**initial_cols, "slack": F.lit(0)}),
        max_edits,
    ).where("anchor")
    slack = F.explode(F.lit(list(range(-max_edits, max_edits + 1))))
    blocked_df = _block_by_segment(
        texts_df.toDF("text").withColumns(initial_cols).withColumn("slack", slack),
        max_edits,
    )
    words_df = words_df.select("block", F.col("text").alias("word"))
    pairs_df = (
        join_lookup(blocked_df.select("text", "block"), words_df, ["block"], "inner")
        .select("text", "word")
        .distinct()
    )
    return pairs_df.withColumn("edits", F.levenshtein("text", "word", max_edits)).where(
        "edits >= 0"
    )
