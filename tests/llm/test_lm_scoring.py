import random
import tracemalloc
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from acequia.llm import lm_scoring
from acequia.llm.corpus import SUB_BATCH_BYTES, slice_by_bytes
from acequia.llm.window_network import BATCH_TOKENS, NetworkConfig, WindowNetwork
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    create_corpus_df,
    create_documents_df,
    load_texts,
    add_conflicting_columns,
)

MODEL_SHAPE = NetworkConfig(radius=2, hidden=12, classes=6)


def sentences(seed, words=300):
    """Generate text from a Markov chain in which each word has two possible successors."""
    rng, state, tokens = random.Random(seed), seed, []
    for _ in range(words):
        state += rng.choice([1, 5])
        tokens.append(SYLLABLES[state % len(SYLLABLES)])
    return " ".join(tokens)


def compute_perplexities(model, texts):
    scores = model.score(pa.array(texts))
    return np.exp(-scores["log_likelihood"] / scores["n_tokens"])


@pytest.fixture(scope="module")
def model(spark):
    return lm_scoring.train_masked_model(
        create_corpus_df(spark, [*map(sentences, range(3000)), *EDGE_CASE_TEXTS]),
        MODEL_SHAPE,
    )


@pytest.fixture
def network():
    num_weights = len(
        WindowNetwork.untrained(MODEL_SHAPE, np.ones(MODEL_SHAPE.tokens)).weights
    )
    return WindowNetwork(
        MODEL_SHAPE, np.random.default_rng(1).normal(0, 0.5, num_weights)
    )


def test_context_is_bidirectional_and_excludes_target_and_other_documents():
    pad_id = MODEL_SHAPE.tokens
    contexts = MODEL_SHAPE.contexts(np.array([1, 2, 3, 4]), np.array([0, 0, 0, 2]))
    assert contexts.T.tolist() == [
        [pad_id, pad_id, 2, 3],
        [pad_id, 1, 3, pad_id],
        [1, 2, pad_id, pad_id],
        [pad_id] * 4,
    ]


def test_probabilities_match_reference_forward_pass_and_sum_to_one(network):
    context = [3, 36, 0, 17]
    ids = np.arange(MODEL_SHAPE.tokens)
    hidden = np.append(
        np.tanh(
            sum(
                network.embeddings[position, token_id]
                for position, token_id in enumerate(context)
            )
        ),
        1,
    )
    class_scores = np.exp(network.class_weights @ hidden)
    member_scores = np.exp(network.member_weights @ hidden)
    expected = (
        class_scores / class_scores.sum() * member_scores.T / member_scores.sum(axis=1)
    ).ravel()
    actual = np.exp(network.log_probabilities(np.tile(context, (len(ids), 1)).T, ids))
    assert actual == pytest.approx(expected) and actual.sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    ids = np.array(
        sorted(
            rng.integers(0, MODEL_SHAPE.tokens, 50),
            key=lambda token: token % MODEL_SHAPE.classes,
        )
    )
    contexts = rng.integers(0, MODEL_SHAPE.tokens + 1, (4, 50))
    for delta in rng.normal(0, 1e-6, (5, len(network.weights))):
        perturbed_networks = (
            WindowNetwork(MODEL_SHAPE, network.weights + step)
            for step in (delta, -delta)
        )
        log_probs_plus, log_probs_minus = (
            net.log_probabilities(contexts, ids) for net in perturbed_networks
        )
        assert network.gradient(contexts, ids) @ delta == pytest.approx(
            (log_probs_minus - log_probs_plus).sum() / 2, rel=1e-4
        )


def test_perplexity_increases_from_held_out_to_shuffled_to_gibberish_text(model):
    text = sentences(-1)
    shuffled = " ".join(random.Random(0).sample(text.split(), 300))
    held_out_ppl, shuffled_ppl, gibberish_ppl = compute_perplexities(
        model, [text, shuffled, "qzx7k wvvq jjq0p " * 50]
    )
    assert held_out_ppl < 3 < len(SYLLABLES) < shuffled_ppl < gibberish_ppl


def test_prediction_uses_left_and_right_context(model):
    baseline_ppl = compute_perplexities(model, [sentences(-2)])
    for side in (slice(0, 2), slice(2, 4)):
        ablated_network = WindowNetwork(MODEL_SHAPE, model.weights.copy())
        ablated_network.embeddings[side] = 0
        assert (
            compute_perplexities(
                replace(model, weights=ablated_network.weights), [sentences(-2)]
            )
            > 1.2 * baseline_ppl
        )


@pytest.mark.parametrize("forks", [1, 18, 200])
def test_expanded_network_is_normalized_and_has_correct_gradient(forks):
    config = replace(MODEL_SHAPE, forks=forks)
    rng = np.random.default_rng(3)
    expanded_network = WindowNetwork(
        config, rng.normal(0, 0.5, sum(map(np.prod, config.layers)))
    )
    ids = np.argsort(config.outputs(np.arange(config.tokens)) % config.classes)
    contexts = np.tile([3, config.tokens, 0, config.tokens - 1], (len(ids), 1)).T
    assert np.exp(
        expanded_network.log_probabilities(contexts, ids)
    ).sum() == pytest.approx(1)
    delta = rng.normal(0, 1e-6, len(expanded_network.weights))
    log_probs_plus, log_probs_minus = (
        WindowNetwork(config, expanded_network.weights + step).log_probabilities(
            contexts, ids
        )
        for step in (delta, -delta)
    )
    assert expanded_network.gradient(contexts, ids) @ delta == pytest.approx(
        (log_probs_minus - log_probs_plus).sum() / 2, rel=1e-4
    )


def test_repeated_words_get_distinct_target_and_context_ids(spark):
    pairs = [f"a{i}xx b{i}xx" for i in range(100, 200)]
    expanded_model = lm_scoring.train_masked_model(
        create_corpus_df(spark, pairs * 1000).coalesce(1), MODEL_SHAPE
    )
    assert (
        len(set(expanded_model.vocabulary.ids(lm_scoring._tokenize(pa.array(pairs)))))
        == 200
    )
    mismatched = [f"a{i}xx b{299 - i}xx" for i in range(100, 200)]
    assert (
        2 * compute_perplexities(expanded_model, pairs)
        < compute_perplexities(expanded_model, mismatched)
    ).all()


def test_words_outside_broadcast_vocabulary_are_scored_by_frequency(
    spark, monkeypatch, either_size
):
    monkeypatch.setattr(
        lm_scoring, "NETWORK_BYTES", MODEL_SHAPE.token_bytes, raising=False
    )
    counts = {"the abxx": 40, "the baxx": 5, "the aaxx": 1, "the bbxx": 0}
    texts = [text for text, count in counts.items() for _ in range(count)]
    small_model = lm_scoring.train_masked_model(
        create_corpus_df(spark, texts), MODEL_SHAPE, steps=1, rate=0
    )
    small_model = replace(small_model, weights=np.zeros_like(small_model.weights))
    rows = collect_by_id(
        lm_scoring.score_pseudo_likelihood(
            create_corpus_df(spark, [*counts, *texts]), small_model
        )
    )
    word_probs = [
        np.exp(rows[doc_id]["log_likelihood"]) * MODEL_SHAPE.tokens**2
        for doc_id in range(4)
    ]
    assert word_probs[:3] == pytest.approx([40 / 50, 5 / 50, 1 / 50], rel=1e-4)
    assert 0 < word_probs[3] < word_probs[2]


def test_scoring_does_not_copy_half_precision_weights(model):
    config = MODEL_SHAPE.grown_to(100_000)
    texts = [sentences(-4)]
    fp16_weights = WindowNetwork.untrained(
        config, np.ones(config.tokens)
    ).weights.astype(np.float16)
    expected = compute_perplexities(
        replace(model, shape=config, weights=fp16_weights.astype(np.float32)), texts
    )
    tracemalloc.start()
    try:
        actual = compute_perplexities(
            replace(model, shape=config, weights=fp16_weights), texts
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert actual == expected and peak_bytes < fp16_weights.nbytes / 2


def test_token_counting_memory_is_bounded_by_sub_batch_size():
    batch = pa.record_batch({"text": ["one two three " * 1000] * 300})
    tracemalloc.start()
    try:
        token_counts = lm_scoring._count_tokens(batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        token_counts["text"].to_pylist() == [b"one", b"two", b"three"]
        and token_counts["count"].to_pylist() == [300_000] * 3
    )
    assert peak_bytes < 20 * SUB_BATCH_BYTES


def test_training_task_receives_all_rows_in_bounded_batches(spark, monkeypatch):
    row_count = spark.sparkContext.accumulator(0)
    oversized_count = spark.sparkContext.accumulator(0)

    def track_batch_sizes(broadcast_model, rate, batches):
        for batch in batches:
            row_count.add(len(batch))
            oversized_count.add(batch.nbytes > 5 * SUB_BATCH_BYTES)
        yield from ()

    monkeypatch.setattr(lm_scoring, "_train_copy", track_batch_sizes)
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs_df = spark.range(120, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) AS text"
    )
    lm_scoring.train_masked_model(docs_df, MODEL_SHAPE, steps=1)
    assert (row_count.value, oversized_count.value) == (120, 0)
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_rebatching_is_independent_of_input_batch_boundaries():
    texts = pa.array(
        [None, "a" * 2_500_000, "", *["b" * 300_000] * 9, None], pa.large_binary()
    )
    expected = [texts[row_slice].fill_null(b"") for row_slice in slice_by_bytes(texts)]
    for batch_size in (1, 4, len(texts)):
        assert (
            list(
                lm_scoring._rebatch_texts(
                    pa.table({"text": texts}).to_batches(batch_size)
                )
            )
            == expected
        )


def test_sparse_encoding_uses_one_bit_per_unchanged_weight():
    weight_delta = np.zeros(8003, np.float32)
    weight_delta[[0, 8001]] = 0.5, -2
    block = pa.Table.from_pylist([lm_scoring._encode_sparse_block(0, 1, weight_delta)])
    assert (
        np.array_equal(next(lm_scoring._decode_sparse_blocks(block)), weight_delta)
        and block.nbytes < 1100
    )


def test_training_task_emits_all_weight_blocks_in_few_batches(model):
    broadcast_model = SimpleNamespace(value=model)
    batches = list(
        lm_scoring._train_copy(
            broadcast_model, 0.2, iter([pa.record_batch({"text": [sentences(-5)]})])
        )
    )
    blocks = pa.Table.from_batches(batches)
    weight_delta = np.concatenate(list(lm_scoring._decode_sparse_blocks(blocks)))
    assert blocks["block"].to_pylist() == list(
        range(lm_scoring.NUM_WEIGHT_BLOCKS)
    ) and set(blocks["seen"].to_pylist()) == {300}
    assert len(weight_delta) == len(model.weights) and weight_delta.any()
    assert len(batches) <= 32


@pytest.mark.parametrize("forks", [0, 200])
def test_per_table_updates_match_dense_adagrad(forks):
    config = replace(MODEL_SHAPE, forks=forks)
    rng = np.random.default_rng(4)
    num_tokens = 2 * BATCH_TOKENS + 1
    ids = rng.integers(0, config.tokens, num_tokens)
    contexts = rng.integers(0, config.tokens + 1, (4, num_tokens))
    trained, reference = (
        WindowNetwork.untrained(config, np.ones(config.tokens)) for _ in range(2)
    )
    trained.learn(contexts, ids, np.ones_like(trained.weights), 0.2)
    squared_grad_sum = np.ones_like(reference.weights)
    for batch in reference._batches(
        ids, np.random.default_rng(num_tokens).permutation(num_tokens)
    ):
        gradient = reference.gradient(contexts[:, batch], ids[batch])
        squared_grad_sum += gradient * gradient
        reference.weights -= 0.2 * gradient / np.sqrt(squared_grad_sum)
    assert np.array_equal(trained.weights, reference.weights)


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ba de"),
        (None, "ba de"),
        (20, sentences(-3, 400_000)),
    ]
    scored_df = lm_scoring.score_pseudo_likelihood(
        add_conflicting_columns(
            create_documents_df(spark, rows), "perplexity", "block"
        ),
        model,
    )
    actual = scored_df.select(
        "doc_id", "n_tokens", "log_likelihood", "perplexity"
    ).collect()
    assert [tuple(row)[1:] for row in actual[:3]] == [(0, 0.0, None)] * 3
    assert all(row.log_likelihood < 0 and row.perplexity > 1 for row in actual[3:])
    assert actual[-3] == actual[-2] and actual[-1].n_tokens == 400_000


def test_empty_corpus_produces_usable_model(spark):
    untrained_model = lm_scoring.train_masked_model(
        create_corpus_df(spark, []), MODEL_SHAPE, steps=1
    )
    assert np.isfinite(compute_perplexities(untrained_model, ["any text"])).all()
    assert (
        lm_scoring.score_pseudo_likelihood(
            create_corpus_df(spark, []), untrained_model
        ).collect()
        == []
    )


def test_all_documents_are_scored_and_duplicates_get_equal_scores(spark, tables):
    texts = load_texts(tables)
    rows = collect_by_id(lm_scoring.pseudo_likelihoods(spark, tables))
    assert rows.keys() == texts.keys()
    score_by_text = {
        texts[doc_id]: row["log_likelihood"] for doc_id, row in rows.items()
    }
    assert all(
        0 > row["log_likelihood"] == pytest.approx(score_by_text[texts[doc_id]])
        for doc_id, row in rows.items()
    )
