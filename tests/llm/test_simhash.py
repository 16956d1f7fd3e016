import random

import numpy as np
import pytest

from acequia.llm import golay, simhash
from acequia.runtime import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    create_documents_df,
    generate_text,
    load_texts,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


def expected_groups(texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.find_connected_components(
        texts, brute_force.find_similar_pairs(fingerprints, 2)
    )
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    ]


def test_golay_code_is_perfect():
    assert sorted(
        golay.compute_syndromes(np.array(golay.enumerate_bit_masks(23, 3)))
    ) == list(range(2048))


def test_decoding_returns_exactly_the_codewords_within_hamming_distance_four():
    messages = np.arange(4096) << golay.CHECK_BITS
    codewords = messages | golay.compute_syndromes(messages)
    words = np.random.default_rng(1).integers(0, 2**23, 300)
    for word, neighbors in zip(words, golay.find_nearby_codewords(words)):
        assert set(neighbors) == set(
            np.flatnonzero(np.bitwise_count(codewords ^ word) <= 4)
        )


@pytest.mark.parametrize("distance", [2, 4])
def test_similar_fingerprints_always_share_a_bucket_key(distance):
    masks = np.array(golay.enumerate_bit_masks(64, distance), np.uint64).view(np.int64)
    rng = np.random.default_rng(distance)
    masks = np.tile(masks, 3) if distance == 2 else rng.choice(masks, 6000)
    originals = rng.integers(-(2**63), 2**63, len(masks))
    original_keys, perturbed_keys = (
        simhash.fuzzy_keys(fingerprints, distance).to_pylist()
        for fingerprints in (originals, originals ^ masks)
    )
    assert all(
        set(left) & set(right) for left, right in zip(original_keys, perturbed_keys)
    )


@pytest.mark.parametrize(
    "distance, bucket_limit", [(2, 10_000), (2, 3), (1, 3), (3, 20)]
)
def test_edges_yield_same_components_as_all_similar_pairs(
    spark, monkeypatch, distance, bucket_limit
):
    monkeypatch.setattr(simhash, "BUCKET_LIMIT", bucket_limit)
    rng = random.Random(distance)
    fingerprints = {
        -77 ^ sum(1 << bit for bit in rng.sample(range(15, 50), rng.randint(1, 5)))
        for _ in range(300)
    }
    edges = collect_rows(
        simhash.link_similar_fingerprints(
            create_literal_df(spark, zip(fingerprints), "bits long"), distance
        )
    )
    pairs = brute_force.find_similar_pairs(
        dict(zip(fingerprints, fingerprints)), distance
    )
    assert {tuple(sorted(edge)) for edge in edges} <= set(pairs)
    components = brute_force.find_connected_components(fingerprints, edges)
    assert components == brute_force.find_connected_components(fingerprints, pairs)
    assert 1 < len(set(components.values())) < len(fingerprints)


def test_simhash_components_match_brute_force(spark, tables):
    result_df = simhash.simhash_components(spark, tables)
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert_rows_equal(result_df, expected_groups(load_texts(tables)))


def test_dedup_keeps_one_document_per_component_with_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                f"{long_text} more",
                *[generate_text(2, 40)] * 20,
            ],
            -3,
        )
    )
    docs_df = create_documents_df(
        spark, [*texts.items(), *texts.items(), (None, "no id")]
    )
    docs_df = add_conflicting_columns(
        docs_df, "bits", "fingerprint", "component_id", "count"
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, texts[doc_id], "mine")
        for doc_id, _, component_id in expected_groups(texts)
        if doc_id == component_id
    ]
    assert len(expected) == 9
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "bits"), expected)


def test_clustering_handles_empty_input(spark):
    assert simhash.cluster_near_duplicates(create_corpus_df(spark, [])).count() == 0


def test_unsupported_max_distance_raises(spark):
    with pytest.raises(ValueError):
        simhash.cluster_near_duplicates(create_corpus_df(spark, []), max_distance=5)
