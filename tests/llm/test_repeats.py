import random

import pyarrow as pa
import pytest

from acequia.llm import repeats, substring_dedup, suffix_dedup
from acequia.llm.words import TokenizedTexts
from acequia.operators import skew
from tests.llm.brute_force import remove_repeated_ngrams, sha256, spaced_words
from tests.llm.corpora import (
    MANY_PARTITIONS_CONF,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    create_documents_df,
    generate_text,
    load_texts,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, settings

parametrize_dedup_methods = pytest.mark.parametrize(
    "remove",
    [substring_dedup.remove_repeated_substrings, suffix_dedup.remove_repeated_passages],
)


def assert_matches_brute_force(result_df, texts, min_length):
    rows = collect_by_id(result_df)
    expected = remove_repeated_ngrams(texts, min_length)
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        words = spaced_words(texts[doc_id])
        assert spaced_words(row["text"]) == expected[doc_id]
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(words) - len(expected[doc_id]),
        )
        assert row["spans"] or row["text"] == texts[doc_id]
        for start, end, source_id, source_start in map(dict.values, row["spans"]):
            assert end - start >= min_length and (source_id, source_start) < (
                doc_id,
                start,
            )
            assert (
                spaced_words(texts[source_id])[source_start:][:min_length]
                == words[start:][:min_length]
            )


def test_minimisers_are_sparse_and_cover_every_window():
    words = TokenizedTexts(
        pa.array([generate_text(1, 5000), "too short", generate_text(2, 5000)])
    )
    sampling = repeats.SamplingConfig(50, 12)
    window_starts, anchors = sampling.choices(words)
    assert (
        (window_starts <= anchors) & (anchors <= window_starts + sampling.margin)
    ).all()
    assert len(sampling.minimisers(words)) == len(set(anchors)) < len(words) / 15


def test_substring_removals_match_brute_force(spark, tables):
    texts = load_texts(tables)
    expected = [
        (
            doc_id,
            n_words := len(spaced_words(texts[doc_id])),
            n_words - len(remaining_words),
            sha256(" ".join(remaining_words)),
        )
        for doc_id, remaining_words in remove_repeated_ngrams(texts, 20).items()
    ]
    result_df = substring_dedup.substring_removals(spark, tables)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_rows_equal(result_df, expected)


def test_passage_removals_match_brute_force(spark, tables):
    assert_matches_brute_force(
        suffix_dedup.passage_removals(spark, tables), load_texts(tables), 50
    )


@parametrize_dedup_methods
def test_dedup_finds_all_repeats_with_skewed_anchors(spark, monkeypatch, remove):
    """A three-word vocabulary makes nearly every anchor a hot key whose first occurrence is rarely the source."""
    monkeypatch.setattr(repeats, "BLOCK_WORDS", 16)
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 5)
    rng = random.Random(7)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(150)]
    with settings(
        spark,
        MANY_PARTITIONS_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        assert_matches_brute_force(
            remove(create_corpus_df(spark, texts), 9, 3), dict(enumerate(texts)), 9
        )


@parametrize_dedup_methods
def test_dedup_handles_edge_case_rows(spark, remove):
    passage = generate_text(3, 20).split()
    long_text = generate_text(4, 200_000)
    synthetic_texts = [
        " ".join(passage),
        "just below the threshold " + " ".join(passage[:19]),
        "spaced\totherwise " + " \n".join(passage) + " end",
        " ".join(passage).upper(),
        "again " * 500,
        f"{generate_text(5, 7)} " * 40,
        long_text,
        f"before {long_text[300_000:900_000]} after",
        *[generate_text(6, 30)] * 12,
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *synthetic_texts], -2))
    docs_df = create_documents_df(
        spark, [*texts.items(), (8, texts[8]), (None, synthetic_texts[0])]
    )
    result_df = remove(
        add_conflicting_columns(
            docs_df, "key", "pos", "range", "wanted", "n_words", "spans"
        ),
        20,
    )
    assert_matches_brute_force(result_df, texts, 20)
    assert {"key", "pos", "range", "wanted", "tags"} < set(result_df.columns)


@parametrize_dedup_methods
def test_dedup_handles_empty_input(spark, remove):
    result_df = remove(create_corpus_df(spark, []))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "text", "n_words", "n_removed", "spans"],
        [],
    )
