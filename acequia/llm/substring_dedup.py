"""Seed-and-extend substring deduplication, joining documents on winnowed anchors.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) samples about one n-gram in seven as an anchor, while guaranteeing
that two copies of a sufficiently long passage share one. Only anchor hashes and positions are joined; words are
fetched and compared only around anchors that occur more than once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.llm.corpus import flat_map_texts, deduplicate_by_doc_id, materialize_step
from acequia.llm.repeats import SamplingConfig, extend_seeds, remove_matches
from acequia.llm.words import TokenizedTexts
from acequia.operators.skew import salted_join
from acequia.sources.tables import read_table

MIN_WORDS = 20
ANCHOR_WORDS = 8


def _winnow(sampling: SamplingConfig, batch: pa.RecordBatch) -> dict:
    tokens = TokenizedTexts(batch["text"])
    anchors = sampling.minimisers(tokens)
    return {
        "key": tokens.window_hashes(sampling.seed_words)[anchors].view(np.int64),
        "doc_id": batch["doc_id"].take(tokens.owners[anchors]),
        "pos": tokens.positions(anchors),
    }


def _join_to_earliest(anchors: DataFrame) -> DataFrame:
    """Build seeds by pairing each later occurrence of a key with the earliest. Hot keys are pre-aggregated, then salted."""
    location = F.struct("doc_id", "pos")
    key_stats = anchors.groupBy("key").agg(
        F.min(location).alias("source"), F.count("*").alias("occurrences")
    )
    duplicate_keys = materialize_step(
        key_stats.filter("occurrences > 1"), "shared-anchors"
    )
    later_occurrences = salted_join(anchors, duplicate_keys, ["key"], "inner").filter(
        location != F.col("source")
    )
    return later_occurrences.selectExpr(
        "doc_id",
        "pos",
        "source.doc_id AS source_id",
        "source.pos AS source_pos",
        "occurrences > 2 AS contested",
    )


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by integer ``doc_id``, then by position in the document. Words are split on ASCII
    whitespace and compared without normalisation. Matching uses the original input, not the text left after removal.

    ``text`` is replaced by the deduplicated text; nulls and texts without repeats are unchanged. Adds ``n_words``,
    ``n_removed`` and the maximal repeated ``spans``, each with word offsets ``start`` and ``end`` (exclusive) and an
    earlier occurrence of its beginning (``source_id``, ``source_start``). See ``deduplicate_by_doc_id`` for null and
    duplicate ids.
    """
    sampling = SamplingConfig(min_words, anchor_words)
    docs = deduplicate_by_doc_id(docs)
    anchors = flat_map_texts(
        docs.select("doc_id", "text"),
        partial(_winnow, sampling),
        "key long, doc_id long, pos int",
    )
    seeds = _join_to_earliest(materialize_step(anchors, "anchors"))
    return remove_matches(docs, extend_seeds(docs, seeds, sampling, _join_to_earliest))


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, the count removed as repeats of 20+ words, and a SHA-256 of the remaining text."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )
