import os
import random
import zlib
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from acequia.llm import packing, pieces
from acequia.runtime import create_literal_df
from tests.llm.brute_force import best_fit_decreasing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    create_documents_df,
    generate_text,
    load_texts,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def get_tokenizer_path(filename=pieces.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def encode_with_reference_tokenizer(texts, filename=pieces.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def create_lengths_df(spark, lengths):
    rows = [(i // 2, i % 2, length) for i, length in enumerate(lengths)]
    return create_literal_df(spark, rows, "doc_id long, piece int, length long")


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    sequence_lengths = {}
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert (
            offset == sequence_lengths.get(sequence_id, 0)
            and offset + length <= capacity
        )
        sequence_lengths[sequence_id] = offset + length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize(
    "name, by_words", [(pieces.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
@pytest.mark.parametrize("forgetful", [False, True])
def test_word_cache_does_not_change_token_ids(monkeypatch, name, by_words, forgetful):
    if forgetful:
        monkeypatch.setattr(pieces, "_SLOT_BITS", 2)
        monkeypatch.setattr(pieces, "MEMORY_BYTES", 10_000)
    encoder = pieces.DocumentEncoder(get_tokenizer_path(name))
    assert encoder.works_by_words == by_words
    for texts in (
        [generate_text(1, 200)],
        [generate_text(1, 300)],
        EDGE_CASE_TEXTS,
        [None],
        EDGE_CASE_TEXTS[::-1],
        [],
    ):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts))[:-1]
        ] == encode_with_reference_tokenizer(texts, name)


def test_encoder_matches_reference_tokenizer_on_random_character_sequences():
    fragments = [*"asJé.,'1  \n\u030c\u00a0", "'ll", "<|endoftext|>"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(2000)
    ]
    ids, _ = pieces.DocumentEncoder().encode(pa.array(texts))
    assert ids.tolist() == [
        token
        for token_ids in encode_with_reference_tokenizer(texts)
        for token in token_ids
    ]


def test_documents_are_chunked_correctly_and_packed_efficiently(spark, tables):
    texts = load_texts(tables)
    expected = [
        (
            doc_id,
            chunk_index,
            2048 * chunk_index,
            len(chunk),
            zlib.crc32(np.array(chunk, "<u4").tobytes()),
        )
        for doc_id, ids in zip(texts, encode_with_reference_tokenizer(texts.values()))
        for chunk_index, chunk in enumerate(batched([*ids, 0], 2048))
    ]
    packed_df = packing.packed_pieces(spark, tables)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [dtype for _, dtype in packed_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= best_fit_decreasing([row[3] for row in expected], 2048) + 1
    )


def test_packing_matches_best_fit_decreasing_with_ties_and_many_small_chunks(spark):
    lengths = random.Random(1).choices(
        [1, 20, 31, 49, 51, 80, 100], [90, 2, 2, 2, 2, 1, 1], k=6000
    )
    assert validate_and_count_sequences(
        packing.pack_pieces(create_lengths_df(spark, lengths), 100), 100
    ) == best_fit_decreasing(lengths, 100)


def test_best_fit_placement_is_independent_of_partitioning(spark):
    for input_df in (
        create_lengths_df(spark, [70, 60, 90, 28, 10]),
        create_lengths_df(spark, [70, 60, 90, 28, 10]).repartition(3),
    ):
        packed_df = packing.pack_pieces(input_df, 100).select(
            "length", "sequence_id", "offset"
        )
        assert_rows_equal(
            packed_df, [(90, 2, 0), (10, 2, 90), (70, 1, 0), (28, 1, 70), (60, 0, 0)]
        )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "the " * 63, "the " * 64, generate_text(1, 30_000)]
        )
    )
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*texts.items(), (3, "one"), (None, "no id")]),
        "piece",
        "length",
        "ids",
    )
    packed_df = packing.pack_pieces(
        add_conflicting_columns(
            pieces.tokenize_into_pieces(docs_df, capacity=64), "offset", "gap", "rank"
        ),
        64,
    )
    validate_and_count_sequences(packed_df, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    restored_tokens = {doc_id: [] for doc_id in texts}
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored_tokens[row.doc_id]) == 64 * row.piece
        restored_tokens[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert list(restored_tokens.values()) == [
        [*ids, 0] for ids in encode_with_reference_tokenizer(texts.values())
    ]


def test_empty_table_produces_no_sequences(spark):
    assert (
        packing.pack_pieces(
            pieces.tokenize_into_pieces(create_corpus_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError):
        packing.pack_pieces(create_lengths_df(spark, [5, length]), 100)
