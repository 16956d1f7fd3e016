"""Best-fit bin packing of document pieces into training sequences, in bulk-synchronous sweeps.

Each sweep range-sorts the pending pieces together with the gaps (remaining capacity) of all sequences, by descending
size. Assignment then reduces to bracket matching: a gap is an opening bracket and a piece a closing one, so each piece
matches the smallest gap that fits it and has not been taken by a larger piece. Pieces competing for a gap are thus
assigned in rank order. A distributed prefix sum gives each bracket its depth, and matching pairs are adjacent within a
depth. Gaps are then reduced by the assigned lengths, and unmatched pieces carry over to the next sweep.

New sequences are opened only when a lower bound shows that the pending pieces need them. Packing takes under a dozen
sweeps regardless of the number of pieces, and only per-length counts are collected to the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acequia.llm.corpus import materialize_step
from acequia.llm.pieces import SEQUENCE_TOKENS, tokenize_into_pieces
from acequia.operators.skew import add_running_totals
from acequia.sources.tables import read_table


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts[::-1])[::-1]


def min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences, given histograms of piece and gap sizes.

    Pieces of at least a given size only fit in gaps of at least that size. The bound applies this constraint to both
    total tokens and piece count.
    """
    capacity = len(piece_counts) - 1
    sizes = np.flatnonzero(piece_counts)
    excess_tokens = _reverse_cumsum(
        (piece_counts - gap_counts) * np.arange(capacity + 1)
    )[sizes]
    gaps_at_least = _reverse_cumsum(gap_counts)
    excess_pieces = _reverse_cumsum(piece_counts)[sizes] - [
        gaps_at_least[size::size].sum() for size in sizes
    ]
    return int(
        max(
            0, *-(-excess_tokens // capacity), *-(-excess_pieces // (capacity // sizes))
        )
    )


def _compute_gap_quotas(piece_counts: np.ndarray, gap_counts: np.ndarray) -> np.ndarray:
    """Return the per-sweep piece quota for each gap size: the number guaranteed to fit, capped at a fair share."""
    sizes = np.arange(len(piece_counts))
    largest_fitting = np.maximum.accumulate(np.where(piece_counts > 0, sizes, 1))
    return np.minimum(
        sizes // largest_fitting,
        -(-np.cumsum(piece_counts) // np.maximum(_reverse_cumsum(gap_counts), 1)),
    )


def _count_by_size(
    pending_df: DataFrame, gaps_df: DataFrame, capacity: int
) -> np.ndarray:
    """Return histograms of piece sizes (row 0) and gap sizes (row 1), up to ``capacity``."""
    sizes_df = pending_df.selectExpr("0 AS kind", "length AS size").union(
        gaps_df.selectExpr("1", "gap")
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, size, count in sizes_df.groupBy("kind", "size").count().collect():
        if size is None or not 0 < size <= capacity:
            raise ValueError(
                f"A piece of length {size} cannot be packed into sequences of {capacity}"
            )
        counts[kind, size] = count
    return counts


def _assign_pieces_to_gaps(
    pending_df: DataFrame, gaps_df: DataFrame, quotas: np.ndarray
) -> DataFrame:
    """Return the pending pieces with the ``sequence_id`` of their assigned gap, or null if unmatched."""
    gap_quota = F.expr(f"array({', '.join(map(str, quotas))})[gap]").cast("int")
    slots_df = gaps_df.select(
        "gap", "sequence_id", F.posexplode(F.array_repeat(F.lit(1), gap_quota))
    )
    brackets_df = slots_df.union(
        pending_df.selectExpr("length", "doc_id", "piece", "-1")
    ).toDF("size", "id", "part", "step")
    ranked_df = brackets_df.selectExpr(
        "struct(-size AS minus_size, step < 0 AS closes, id, part) AS rank", "step"
    )
    depths_df = add_running_totals(ranked_df, [], "rank", ["step"])
    # Each depth is crossed at most once in each direction per size, so no window partition exceeds 2 * capacity rows.
    depth_window = Window.partitionBy(
        F.expr("step_before + greatest(step, 0)")
    ).orderBy("rank")
    matched_df = depths_df.withColumn(
        "sequence_id", F.lag("rank.id").over(depth_window)
    ).filter("rank.closes")
    return matched_df.selectExpr(
        "rank.id AS doc_id",
        "rank.part AS piece",
        "-rank.minus_size AS length",
        "sequence_id",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` in that sequence to each row from ``tokenize_into_pieces``.

    Pieces are keyed by ``doc_id`` and ``piece``, which also break ties, so the result does not depend on partitioning.
    Within a sequence, pieces are contiguous and ordered longest first. Raises ValueError if a ``length`` is null or not
    between 1 and ``capacity``.
    """
    pieces = materialize_step(pieces.drop("sequence_id", "offset"), "pieces")
    pending_df = pieces.select("doc_id", "piece", "length")
    assignment_dfs = [
        pending_df.withColumn("sequence_id", F.lit(None).cast("long")).limit(0)
    ]

    def create_empty_sequences(first_id: int, count: int) -> DataFrame:
        return pieces.sparkSession.range(first_id, first_id + count).selectExpr(
            "id AS sequence_id", f"{capacity}L AS gap"
        )

    gaps_df = create_empty_sequences(0, 0)
    n_sequences = 0
    while (counts := _count_by_size(pending_df, gaps_df, capacity))[0].any():
        counts[1, capacity] += (n_new := min_sequences_needed(*counts))
        gaps_df = gaps_df.union(create_empty_sequences(n_sequences, n_new))
        n_sequences = n_sequences + n_new
        sweep_df = materialize_step(
            _assign_pieces_to_gaps(pending_df, gaps_df, _compute_gap_quotas(*counts)),
            "sweep",
        )
        assignment_dfs.append(sweep_df.filter("sequence_id IS NOT NULL"))
        pending_df = sweep_df.filter("sequence_id IS NULL").drop("sequence_id")
        gap_deltas_df = gaps_df.union(
            assignment_dfs[-1].selectExpr("sequence_id", "-length")
        )
        gaps_df = materialize_step(
            gap_deltas_df.groupBy("sequence_id")
            .agg(F.sum("gap").alias("gap"))
            .filter("gap > 0"),
            "gaps",
        )

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "doc_id", "piece"
    )
    assigned_df = reduce(DataFrame.union, assignment_dfs).withColumn(
        "offset", F.sum("length").over(sequence_window) - F.col("length")
    )
    return pieces.join(assigned_df.drop("length"), ["doc_id", "piece"])


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and each piece's ``doc_ids`` and ``offsets`` entry."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("of"))
    ids = F.aggregate("of.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
        "ids"
    )
    return grouped_df.select(
        "sequence_id",
        ids,
        F.col("of.doc_id").alias("doc_ids"),
        F.col("of.offset").alias("offsets"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with a CRC-32 of its token ids and its position in a 2,048-token sequence."""
    pieces = tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
