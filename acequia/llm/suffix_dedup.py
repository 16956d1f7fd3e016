"""Passage deduplication with a sparse suffix array.

Only suffixes that start at minimisers are sampled, about one in twenty (Grabowski and Raniszewski, "Sampling the
suffix array with minimizers", 2015). They are range-partitioned and sorted by a word prefix that two copies of a
passage are guaranteed to share, then by corpus position. Comparing adjacent suffixes yields *runs* with a common
prefix; the earliest suffix in a run is its *leader*. Matches with the leader are extended in both directions.

Because the position is part of the sort key, a large run can span multiple partitions, which avoids skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acequia.llm.corpus import flat_map_texts, deduplicate_by_doc_id, materialize_step
from acequia.llm.repeats import SamplingConfig, extend_seeds, remove_matches
from acequia.llm.words import TokenizedTexts
from acequia.sources.tables import read_table

MIN_WORDS = 50
SORT_DEPTH = 12

_RUN_SCHEMA = "doc_id long, pos int, source_id long, source_pos int, contested boolean, border_key binary"


def _sample_suffixes(sampling: SamplingConfig, batch: pa.RecordBatch) -> dict:
    tokens = TokenizedTexts(batch["text"])
    starts = sampling.minimisers(tokens)
    return {
        "key": tokens.phrases(starts, sampling.seed_words),
        "doc_id": batch["doc_id"].take(tokens.owners[starts]),
        "pos": tokens.positions(starts),
    }


def _build_run_batch(
    members: pa.RecordBatch, leaders: pa.RecordBatch, contested, border_keys: pa.Array
) -> pa.RecordBatch:
    columns = [
        members["doc_id"],
        members["pos"],
        leaders["doc_id"],
        leaders["pos"],
        contested,
        border_keys,
    ]
    return pa.record_batch(
        columns,
        names=["doc_id", "pos", "source_id", "source_pos", "contested", "border_key"],
    )


def _compare_adjacent_suffixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan one sorted partition and pair each suffix whose key equals the previous one with its run leader.

    The first and last runs may continue in other partitions, so their leaders are also emitted, with ``border_key`` set.
    """
    last_leader = None
    for batch in filter(len, batches):
        if last_leader is None:
            yield _build_run_batch(batch[:1], batch[:1], [True], batch["key"][:1])
        else:
            batch = pa.concat_batches([last_leader, batch])
        is_leader = np.append(
            True, pc.not_equal(batch["key"][1:], batch["key"][:-1]).to_numpy(False)
        )
        leader_idx = np.flatnonzero(is_leader)
        run_ids = np.cumsum(is_leader) - 1
        contested = np.bincount(run_ids) > 2
        contested[[0, -1]] = True
        member_run_ids = run_ids[~is_leader]
        null_keys = pa.nulls(len(member_run_ids), batch["key"].type)
        yield _build_run_batch(
            batch.filter(~is_leader),
            batch.take(leader_idx[member_run_ids]),
            contested[member_run_ids],
            null_keys,
        )
        last_leader = batch.take(leader_idx[-1:])
    if last_leader is not None:
        yield _build_run_batch(last_leader, last_leader, [True], last_leader["key"])


def _pair_with_run_leaders(suffixes: DataFrame) -> DataFrame:
    """Build seeds by sorting the suffixes and pairing each with the earliest suffix in its run."""
    sort_cols = ["key", "doc_id", "pos"]
    suffix_array = suffixes.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    runs = materialize_step(
        suffix_array.mapInArrow(_compare_adjacent_suffixes, _RUN_SCHEMA),
        "suffix-runs",
        bulky=True,
    )

    # Safe to broadcast: there are two border rows per partition, regardless of corpus size.
    border_rows = runs.filter(F.col("border_key").isNotNull()).distinct()
    earliest = F.min(F.struct("doc_id", "pos")).over(Window.partitionBy("border_key"))
    global_leaders = F.broadcast(
        border_rows.select("source_id", "source_pos", earliest.alias("leader"))
    )
    members = runs.filter(F.col("border_key").isNull()).union(border_rows)
    seeds = members.join(global_leaders, ["source_id", "source_pos"], "left").select(
        "doc_id",
        "pos",
        F.coalesce("leader.doc_id", "source_id").alias("source_id"),
        F.coalesce("leader.pos", "source_pos").alias("source_pos"),
        "contested",
    )
    return seeds.filter("doc_id != source_id OR pos != source_pos")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, sort_depth: int = SORT_DEPTH
) -> DataFrame:
    """Remove all but the first occurrence of every passage of at least ``min_words`` words.

    Occurrences are ordered by integer ``doc_id``, then by position in the document. Words are split on ASCII
    whitespace and compared without normalisation.

    ``text`` is replaced by the deduplicated text; nulls and texts without repeats are unchanged. Adds ``n_words``,
    ``n_removed`` and the maximal repeated ``spans``, each with word offsets ``start`` and ``end`` (exclusive) and an
    earlier occurrence of its beginning (``source_id``, ``source_start``). See ``deduplicate_by_doc_id`` for null and
    duplicate ids.
    """
    sampling = SamplingConfig(min_words, sort_depth)
    docs = deduplicate_by_doc_id(docs)
    sample_fn = partial(_sample_suffixes, sampling)
    suffixes = flat_map_texts(
        docs.select("doc_id", "text"), sample_fn, "key binary, doc_id long, pos int"
    )
    seeds = _pair_with_run_leaders(suffixes)
    return remove_matches(
        docs, extend_seeds(docs, seeds, sampling, _pair_with_run_leaders)
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with repeated passages of 50+ words removed, along with the removed spans."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", "spans", "text")
