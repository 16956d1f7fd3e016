"""SimHash near-duplicate detection, using Golay-code join keys to find fingerprints within a small Hamming distance.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, one segment is equal
and the next differs in at most two bits, which ``golay`` tolerates. The exact bits of one segment plus a codeword
index of the next therefore form a 33-bit key that both share. Each fingerprint has about 16 such keys; candidate
pairs are found by joining on them and then verified. There are no false negatives, and texts are never shuffled.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from acequia.llm import golay
from acequia.llm.corpus import (
    build_list_array,
    deduplicate_by_doc_id,
    apply_text_udf,
    materialize_step,
    exclude_doc_ids,
)
from acequia.llm.words import as_bytes
from acequia.operators.graph import connected_components
from acequia.operators.skew import salted_join
from acequia.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

# (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Buckets with more distinct fingerprints than this are linked without pairwise comparison.
BUCKET_LIMIT = 128


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is one shingle; a text with no words yields zero.
    """

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {
            "bits": [
                _compute_fingerprint(text, shingle_words) for text in as_bytes(texts)
            ]
        }

    return apply_text_udf(fingerprint_batch, "bits long", text)["bits"]


def fuzzy_keys(fingerprints: np.ndarray, max_distance: int) -> pa.Array:
    """Return the join keys of each fingerprint. Fingerprints within ``max_distance`` bits share at least one key.

    At a distance of three or four bits, all segments may differ, but two are within the code's tolerance. Keys are
    then pairs of codeword indices: there are five times as many, and they are only 24 bits long.
    """
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    codewords = [golay.find_nearby_codewords(segment) for segment in segments]
    prefixes = (
        [segment[:, None] for segment in segments]
        if max_distance < len(SEGMENTS)
        else codewords
    )
    keys_by_table = [
        (table_idx << golay.WORD_BITS | prefix[:, :, None]) << golay.INDEX_BITS
        | suffix[:, None, :]
        for table_idx, (prefix, suffix) in enumerate(
            zip(prefixes, codewords[1:] + codewords[:1])
        )
    ]
    keys = np.hstack(keys_by_table)
    keys = np.sort(keys.reshape(-1, keys.shape[1] * golay.MAX_CODEWORDS))
    is_distinct = np.diff(keys, prepend=-1) != 0
    return build_list_array(
        np.nonzero(is_distinct)[0], len(keys), pa.array(keys[is_distinct])
    )


def _find_close_pairs(keyed: DataFrame, max_distance: int) -> DataFrame:
    pairs = keyed.select("key", F.col("bits").alias("a")).join(
        keyed.select("key", F.col("bits").alias("b")), "key"
    )
    return pairs.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that give the same connected components as all close pairs, at linear cost.

    Two close fingerprints share a midpoint in Hamming space. Every fingerprint within ``ceil(max_distance / 2)`` bits
    of a point is close to any within ``floor(max_distance / 2)`` bits of it, and is linked to one of those.
    """
    masks = np.array(
        golay.enumerate_bit_masks(64, (max_distance + 1) // 2), np.uint64
    ).view(np.int64)
    exploded = fingerprints.select("bits", F.explode(F.lit(masks)).alias("mask"))
    representative = F.min(
        F.when(F.bit_count("mask") <= max_distance // 2, F.col("bits"))
    )
    # The size of each group is bounded by the number of masks.
    midpoints = exploded.groupBy(F.expr("bits ^ mask")).agg(
        representative.alias("a"), F.collect_list("bits").alias("members")
    )
    return (
        midpoints.filter(F.size("members") > 1)
        .select("a", F.explode("members").alias("b"))
        .filter("a != b")
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all distinct ``bits`` values within ``max_distance`` of each other."""

    @F.arrow_udf("array<long>")
    def fuzzy_keys_udf(bits: pa.Array) -> pa.Array:
        return fuzzy_keys(bits.to_numpy(), max_distance)

    keyed = materialize_step(
        fingerprints.select(F.explode(fuzzy_keys_udf("bits")).alias("key"), "bits"),
        "fuzzy-keys",
    )
    buckets = materialize_step(
        keyed.groupBy("key").count().filter("count > 1"), "buckets"
    )
    candidates = materialize_step(
        salted_join(keyed, buckets, ["key"], "inner"), "shared-keys"
    )
    is_hot_key = F.col("count") > BUCKET_LIMIT
    hot_key_edges = _link_via_midpoints(
        candidates.filter(is_hot_key).select("bits").distinct(), max_distance
    )
    return materialize_step(
        _find_close_pairs(candidates.filter(~is_hot_key), max_distance)
        .union(hot_key_edges)
        .distinct(),
        "links",
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates, returning only ``doc_id``, ``fingerprint`` (a long) and ``component_id`` per document.

    Fingerprints are linked if their Hamming distance is at most ``max_distance`` (0 to 4). ``component_id`` is the
    smallest ``doc_id`` in the connected component, including the document itself. Null texts and texts with no words
    have fingerprint zero and are linked like any other. See ``deduplicate_by_doc_id`` for null and duplicate ids.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 2 * golay.MAX_BIT_ERRORS:
        raise ValueError(
            "Shingles need a word, and the distance must be between 0 and 4 bits"
        )
    doc_fingerprints = deduplicate_by_doc_id(docs.select("doc_id", "text")).withColumn(
        "bits", fingerprint("text", shingle_words)
    )
    doc_fingerprints = materialize_step(doc_fingerprints.drop("text"), "fingerprints")
    distinct_fingerprints = materialize_step(
        doc_fingerprints.groupBy("bits").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )

    components = connected_components(
        link_similar_fingerprints(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "bits")
    members = materialize_step(
        distinct_fingerprints.join(components, "bits"), "linked-fingerprints"
    )
    min_doc_ids = materialize_step(
        members.groupBy("component").agg(F.min("first_id").alias("linked_id")),
        "components",
    )
    linked = salted_join(members.drop("first_id"), min_doc_ids, ["component"], "inner")
    component_id = F.coalesce("linked_id", "first_id").alias("component_id")
    labels = materialize_step(
        distinct_fingerprints.join(linked, "bits", "left").select("bits", component_id),
        "fingerprint-labels",
    )
    return salted_join(doc_fingerprints, labels, ["bits"]).select(
        "doc_id", F.col("bits").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster found by ``cluster_near_duplicates``."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = cluster_near_duplicates(docs, shingle_words, max_distance).filter(
        "doc_id != component_id"
    )
    return exclude_doc_ids(
        docs, materialize_step(duplicates.select("doc_id"), "near-duplicates")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
