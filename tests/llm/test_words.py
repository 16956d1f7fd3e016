import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from acequia.llm.corpus import deduplicate_by_doc_id, slice_by_bytes
from acequia.llm.words import (
    ALPHANUMERIC,
    WITH_PUNCTUATION,
    TokenizedTexts,
    merge_ranges,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

TEXTS_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_TEXTS) | st.text("aB é.\n\x00", max_size=60), max_size=6
)


def spelled(words):
    return [word.decode() for word in words.spelled().to_pylist()]


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_tokenization_matches_brute_force(texts):
    array = pa.array(texts, pa.string())
    for words, tokenize in (
        (TokenizedTexts(array), brute_force.spaced_words),
        (TokenizedTexts(array, ALPHANUMERIC, lower=True), brute_force.plain_words),
    ):
        assert spelled(words) == [word for text in texts for word in tokenize(text)]
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]


@given(TEXTS_STRATEGY, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_window_hashes_are_equal_iff_tokens_are_equal(texts, length):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    starts = words.windows(length)
    expected = [
        window
        for text in texts
        for window in brute_force.windows(brute_force.spaced_words(text), length)
    ]
    assert words.phrases(starts, length).to_pylist() == [
        f"{' '.join(window)} ".encode() for window in expected
    ]
    hashes = words.window_hashes(length)[starts].tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_tokenization_can_include_punctuation():
    assert spelled(TokenizedTexts(pa.array(["Well, it's so!?"]), WITH_PUNCTUATION)) == [
        "Well",
        ",",
        "it",
        "'",
        "s",
        "so",
        "!?",
    ]


def test_removing_token_ranges_preserves_other_bytes():
    texts = pa.array([" a b\nc  d ", None, "É f", "g"])
    result = TokenizedTexts(texts).cut_out(
        texts, np.array([1, 3, 4]), np.array([2, 4, 6])
    )
    assert result.to_pylist() == [" a c  ", None, "", "g"]


def test_ranges_are_not_merged_across_texts():
    first_indices, ends = merge_ranges(
        np.array([0, 0, 0, 1]), np.array([3, 0, 1, 5]), np.array([5, 3, 2, 7])
    )
    assert (first_indices.tolist(), ends.tolist()) == ([1, 3], [5, 7])


def test_slice_by_bytes_covers_each_row_exactly_once():
    assert slice_by_bytes(pa.array(["abc", None, "d" * 9, "e", "f"]), 4) == [
        slice(0, 3),
        slice(3, 5),
    ]


def test_deduplicate_keeps_one_row_per_doc_id(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, None),
        (2, "b"),
        (2, "c"),
        (None, "d"),
        (3, None),
        (4, None),
        (4, None),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows), "count", "row"
    ).select("tags", "text", "count", "row", "doc_id")
    deduplicated_df = deduplicate_by_doc_id(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, "a"), (2, "c"), (3, None), (4, None)],
    )
