"""Language-model scoring by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context by a ``WindowNetwork``; the document score
is the sum of those conditional log-probabilities. Tokens are lowercased words and runs of punctuation.

The model is trained on the whole corpus using iterative parameter mixing (McDonald, Hall and Mann, 2010). Spark builds
the vocabulary; then, in each of a few steps, every task trains a replica of the network on a subset of its partition,
and Spark averages the replicas.

The network size scales with the corpus: every token that occurs at least ``MIN_COUNT`` times has its own id, as both
target and context. Rarer tokens, and the least frequent ones of a vocabulary too large to broadcast, are hashed into
shared ids by suffix. They are disambiguated by a join against the full token counts, which stay distributed. Only
unseen tokens fall back to a byte-bigram model.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.llm.corpus import (
    SUB_BATCH_BYTES,
    build_list_array,
    flat_map_texts,
    apply_text_udf,
    slice_by_bytes,
    materialize_step,
    broadcast_with_code,
    temp_column_name,
    expand_struct,
)
from acequia.llm.matrices import allocate_aligned
from acequia.llm.window_network import NetworkConfig, WindowNetwork
from acequia.llm.words import WITH_PUNCTUATION, TokenizedTexts, as_bytes, mix64
from acequia.operators.skew import join_lookup
from acequia.sources.tables import read_table

AVERAGING_STEPS = 3
LEARNING_RATE = 0.2
MIN_COUNT = 2

# Size limit for the broadcast weights. They are sent as float16; a training task holds three times as much.
NETWORK_BYTES = 64 * 1024 * 1024

# Number of blocks each trained replica is split into for the shuffle, and replicas of a block averaged per group.
NUM_WEIGHT_BLOCKS = 1024
REPLICAS_PER_GROUP = 1024

# Amortize the fixed overhead of each Arrow batch. This many blocks of the largest network take about 1 MB.
BLOCKS_PER_BATCH = 32

# Keep batches small: a task holds several copies of each text batch, in Python and in JVM off-heap memory.
BATCH_BYTES = 4 * SUB_BATCH_BYTES

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOCK_SCHEMA = "block long, seen long, size long, changed binary, values binary"
_RARE_TOKENS_TYPE = "array<struct<text: binary, guess: double>>"


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def _rebatch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Split a task's texts like ``slice_by_bytes``, ignoring the input batch boundaries."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for text in as_bytes(batch["text"]):
            buffer.append(text)
            is_full, buffered_bytes = divmod(
                buffered_bytes + len(text), SUB_BATCH_BYTES
            )
            if is_full:
                yield pa.array(buffer, pa.large_binary())
                buffer = []
    if buffer:
        yield pa.array(buffer, pa.large_binary())


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, WITH_PUNCTUATION, lower=True)


def _extract_byte_bigrams(tokens: TokenizedTexts, indices: np.ndarray) -> np.ndarray:
    """Return the integer-encoded byte bigrams of the selected tokens, each padded with a space on both sides."""
    token_bytes = np.frombuffer(
        tokens.phrases(indices, 1).buffers()[2], np.uint8
    ).astype(np.intp)
    return np.roll(token_bytes, 1) << 8 | token_bytes


class Vocabulary:
    """Maps each ``common`` token to its own id. Others are hashed into the first ``shared`` ids by their last two bytes."""

    def __init__(self, common_tokens: pa.Array, size: int):
        self.common = pd.Index(_tokenize(common_tokens).hashes)
        self.size = size
        self.shared = size - len(common_tokens)

    def ids(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the id of each token."""
        ids = self.common.get_indexer(tokens.hashes) + self.shared
        rare_idx = np.flatnonzero(ids < self.shared)
        suffix_starts = np.maximum(tokens.ends[rare_idx] - 2, tokens.starts[rare_idx])
        ids[rare_idx] = (
            mix64(
                tokens.leading_bytes(
                    suffix_starts, tokens.ends[rare_idx] - suffix_starts
                )
            )
            % self.shared
        )
        return ids


@dataclass(frozen=True)
class MaskedModel:
    """Masked language model: vocabulary, network, token ``counts`` and byte-bigram log-probabilities (``spelling``).

    For a rare token the network predicts only its shared id. That probability is split among the id's tokens in
    proportion to their counts, normalized by ``totals``. Part of each total is reserved for ``unseen`` tokens (Witten
    and Bell, 1991) and distributed by the byte-bigram model, so out-of-vocabulary gibberish cannot score well.
    """

    vocabulary: Vocabulary
    spelling: np.ndarray
    shape: NetworkConfig
    weights: np.ndarray
    unseen: np.ndarray
    totals: np.ndarray
    counts: DataFrame | None

    @cached_property
    def network(self) -> WindowNetwork:
        """The network, backed directly by ``weights`` so that workers do not hold a second copy."""
        return WindowNetwork(self.shape, self.weights)

    def broadcast(self) -> Broadcast:
        """Broadcast the model with float16 weights and without the ``counts`` DataFrame."""
        return broadcast_with_code(
            self.counts.sparkSession,
            replace(self, weights=self.weights.astype(np.float16), counts=None),
        )

    def score(self, texts: pa.Array) -> dict:
        """Return the token count and log-likelihood of each text, treating rare tokens as unseen.

        ``rare`` lists each rare token with its ``guess``, the estimate used in place of its log count.
        """
        tokens = _tokenize(texts)
        ids = self.vocabulary.ids(tokens)
        log_probs = self.network.log_probabilities(
            self.shape.contexts(ids, tokens.owners), ids
        )
        rare_idx = np.flatnonzero(ids < self.vocabulary.shared)
        n_bigrams = tokens.ends[rare_idx] - tokens.starts[rare_idx] + 1
        estimates = np.add.reduceat(
            self.spelling[_extract_byte_bigrams(tokens, rare_idx)],
            np.cumsum(n_bigrams) - n_bigrams,
        )
        estimates += np.log(self.unseen[ids[rare_idx]])
        log_probs[rare_idx] += estimates - np.log(self.totals[ids[rare_idx]])
        rare_tokens = build_list_array(
            tokens.owners[rare_idx],
            len(texts),
            {"text": tokens.spelled().take(rare_idx), "guess": estimates},
        )
        return {
            "n_tokens": tokens.counts,
            "log_likelihood": tokens.totals(log_probs),
            "rare": rare_tokens,
        }


def _count_tokens(batch: pa.RecordBatch) -> dict:
    all_tokens = pa.chunked_array(
        [
            _tokenize(batch["text"][rows]).spelled()
            for rows in slice_by_bytes(batch["text"])
        ]
    )
    tokens, counts = all_tokens.value_counts().flatten()
    return {"text": tokens, "count": counts}


def _count_ids_and_bigrams(vocabulary: Vocabulary, batch: pa.RecordBatch) -> dict:
    """Count occurrences per id, tokens per id and byte bigrams in a batch of distinct tokens, as one sparse vector."""
    tokens = _tokenize(batch["text"])
    ids = vocabulary.ids(tokens)
    counts_by_id = [
        np.bincount(ids, weights, vocabulary.size)
        for weights in (batch["count"].to_numpy(), None)
    ]
    counts = np.concatenate(
        [
            *counts_by_id,
            np.bincount(_extract_byte_bigrams(tokens, np.arange(len(tokens)))),
        ]
    )
    return {"index": np.flatnonzero(counts), "value": counts[counts != 0]}


def _sum_to_dense_vector(entries_df: DataFrame, size: int) -> np.ndarray:
    sums = entries_df.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["index"].to_numpy(), sums["value"].to_numpy(), size)


def _build_vocabulary(counts: DataFrame, shape: NetworkConfig) -> Vocabulary:
    frequent_df = counts.where(F.col("count") >= MIN_COUNT).orderBy(
        F.desc("count"), "text"
    )
    common_tokens = (
        frequent_df.limit(NETWORK_BYTES // shape.token_bytes)
        .toArrow()["text"]
        .to_pylist()
    )
    size = shape.grown_to(len(common_tokens) + max(shape.classes**2 // 16, 1)).tokens
    # Sort the tokens in the trees by suffix, so that those with the same suffix share internal-node weights.
    n_direct = max(shape.classes**2 - shape.roots - (size - len(common_tokens)), 0)
    common_tokens[n_direct:] = sorted(
        common_tokens[n_direct:], key=lambda token: token[::-1]
    )
    return Vocabulary(pa.array(common_tokens, pa.large_binary()), size)


def _init_model(texts_df: DataFrame, shape: NetworkConfig) -> MaskedModel:
    partial_counts_df = flat_map_texts(
        texts_df, _count_tokens, "text binary, count long", BATCH_BYTES
    )
    with _limit_arrow_batch_size(texts_df.sparkSession):
        counts_df = materialize_step(
            partial_counts_df.groupBy("text").agg(F.sum("count").alias("count")),
            "token-counts",
        )
    vocabulary = _build_vocabulary(counts_df, shape)
    shape = shape.grown_to(vocabulary.size)

    entries_df = flat_map_texts(
        counts_df,
        partial(_count_ids_and_bigrams, vocabulary),
        "index int, value double",
    )
    sums = _sum_to_dense_vector(entries_df, 2 * shape.tokens + 256 * 256)
    id_counts, tokens_per_id, bigram_counts = np.split(
        sums, [shape.tokens, 2 * shape.tokens]
    )
    smoothed = bigram_counts.reshape(256, 256) + 0.01
    bigram_log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).ravel()
    weights = WindowNetwork.untrained(shape, id_counts).weights
    unseen = tokens_per_id[: vocabulary.shared] + 1
    return MaskedModel(
        vocabulary,
        bigram_log_probs,
        shape,
        weights,
        unseen,
        id_counts[: vocabulary.shared] + unseen,
        counts_df,
    )


def _encode_sparse_block(block: int, seen: int, values: np.ndarray) -> dict:
    """Encode a block as a bitmask and its nonzero values, since a task only updates weights for tokens it sees."""
    nonzero = values != 0
    mask = np.packbits(nonzero)
    fp16_values = values[nonzero].astype(np.float16)
    return {
        "block": block,
        "seen": seen,
        "size": len(values),
        "changed": mask.tobytes(),
        "values": fp16_values.tobytes(),
    }


def _decode_sparse_blocks(blocks: pa.Table) -> Iterator[np.ndarray]:
    for size, mask, packed in zip(blocks["size"], blocks["changed"], blocks["values"]):
        nonzero = np.unpackbits(
            np.frombuffer(mask.as_py(), np.uint8), count=size.as_py()
        ).view(bool)
        values = np.zeros(len(nonzero), np.float32)
        values[nonzero] = np.frombuffer(packed.as_py(), np.float16)
        yield values


def _train_copy(
    shared: Broadcast, rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train a replica on one partition and yield its weight deltas with the number of tokens seen."""
    # Python workers are reused, and Arrow's memory pool retains allocations from earlier tasks.
    pa.default_memory_pool().release_unused()
    model = shared.value
    weights = allocate_aligned(len(model.weights), model.weights)
    network, squared_grads, n_tokens = (
        WindowNetwork(model.shape, weights),
        allocate_aligned(len(weights), 1),
        0,
    )
    for texts in _rebatch_texts(batches):
        tokens = _tokenize(texts)
        ids = model.vocabulary.ids(tokens)
        network.learn(
            model.shape.contexts(ids, tokens.owners), ids, squared_grads, rate
        )
        n_tokens += len(ids)
    if n_tokens:
        weights -= model.weights
        for blocks in batched(
            enumerate(np.array_split(weights, NUM_WEIGHT_BLOCKS)), BLOCKS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(
                [
                    _encode_sparse_block(block, n_tokens, values)
                    for block, values in blocks
                ]
            )


def _average_replicas(copies: pa.Table) -> pa.Table:
    token_counts = copies["seen"].to_pylist()
    weighted_sum = sum(
        n_tokens * values
        for n_tokens, values in zip(token_counts, _decode_sparse_blocks(copies))
    )
    return pa.Table.from_pylist(
        [
            _encode_sparse_block(
                copies["block"][0].as_py(),
                sum(token_counts),
                weighted_sum / sum(token_counts),
            )
        ]
    )


def _compute_mean_update(copies: DataFrame) -> np.ndarray | float:
    grouped_df = copies.withColumn(
        "group", F.floor(F.spark_partition_id() / REPLICAS_PER_GROUP)
    )
    group_means_df = grouped_df.groupBy("block", "group").applyInArrow(
        _average_replicas, _BLOCK_SCHEMA
    )
    blocks = materialize_step(
        group_means_df.groupBy("block").applyInArrow(_average_replicas, _BLOCK_SCHEMA),
        "weight-changes",
    ).toArrow()
    return (
        np.concatenate(list(_decode_sparse_blocks(blocks.sort_by("block"))))
        if len(blocks)
        else 0.0
    )


def train_masked_model(
    docs: DataFrame,
    shape: NetworkConfig = NetworkConfig(),
    epochs: int = 1,
    steps: int = AVERAGING_STEPS,
    rate: float = LEARNING_RATE,
) -> MaskedModel:
    """Train on every token of every text once per epoch, averaging the replicas ``steps`` times per epoch.

    The result depends slightly on the input partitioning. If the corpus has no tokens, the network stays untrained.
    """
    model = _init_model(docs.select("text"), shape)
    for step in range(epochs * steps):
        texts_df = docs.where(
            F.pmod(F.xxhash64("doc_id"), F.lit(steps)) == step % steps
        ).select("text")
        model_bc = model.broadcast()
        updates_df = texts_df.mapInArrow(
            partial(_train_copy, model_bc, rate), _BLOCK_SCHEMA
        )
        with _limit_arrow_batch_size(docs.sparkSession):
            model = replace(
                model, weights=model.weights + _compute_mean_update(updates_df)
            )
        model_bc.destroy()
    return model


def score_pseudo_likelihood(
    docs: DataFrame, model: MaskedModel, onto: str = "*"
) -> DataFrame:
    """Add ``n_tokens``, the total ``log_likelihood`` in nats, and the per-token ``perplexity``.

    ``onto`` selects the input columns to keep. Row order is preserved. A null or blank text gets zero tokens, a
    log-likelihood of zero and a null perplexity.
    """
    model_bc = model.broadcast()
    row_id_col = temp_column_name()
    rare_col = temp_column_name()
    correction_col = temp_column_name()

    def score(texts: pa.Array) -> dict:
        scores = model_bc.value.score(texts)
        return scores | {rare_col: scores["rare"]}

    scores = apply_text_udf(
        score,
        f"n_tokens long, log_likelihood double, {rare_col} {_RARE_TOKENS_TYPE}",
        "text",
    )
    indexed_df = expand_struct(docs, scores, onto).withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    with _limit_arrow_batch_size(docs.sparkSession):
        estimated_df = materialize_step(indexed_df, "guessed-scores", bulky=True)
    rare_counts_df = join_lookup(
        estimated_df.select(row_id_col, F.inline(rare_col)),
        model.counts,
        ["text"],
        "inner",
    )
    corrections_df = materialize_step(
        rare_counts_df.groupBy(row_id_col).agg(
            F.sum(F.log("count") - F.col("guess")).alias(correction_col)
        ),
        "rare-token-gains",
    )
    scored_df = join_lookup(
        estimated_df.drop(rare_col), corrections_df, [row_id_col]
    ).orderBy(row_id_col)
    scored_df = scored_df.withColumn(
        "log_likelihood",
        F.col("log_likelihood") + F.coalesce(correction_col, F.lit(0.0)),
    )
    return scored_df.drop(row_id_col, correction_col).withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on all documents and return each document's pseudo-log-likelihood and perplexity."""
    docs = read_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(docs, train_masked_model(docs), onto="doc_id")
