"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import os
from functools import cached_property, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from acequia.llm.corpus import (
    SUB_BATCH_BYTES,
    flat_map_texts,
    deduplicate_by_doc_id,
    broadcast_with_code,
)
from acequia.llm.words import TokenizedTexts, as_strings, concat_ranges

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0

# An encoder clears its cache once the cached words and ids exceed this many bytes.
MEMORY_BYTES = 96 * 1024 * 1024

_SLOT_BITS = 23
_WORDS_PER_CALL = 512
_TOKENIZER_PROBE_TEXT = " It's a  test,\tof 12 34 words . \n\nAnd\r\nDéjà vu ! ? It's, it is. abcdefghijklmnopqrstuvwxyz "


class DocumentEncoder:
    """Encodes texts using a tokenizer file from the ``tokenizers`` library.

    If the tokenizer drops whitespace and splits trailing commas and periods from words, a word's ids do not depend
    on its context. Each distinct word is then encoded once and cached, which is several times faster and produces
    the same ids.
    """

    def __init__(self, tokenizer_path: str | None = None):
        self.definition = Path(
            tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        ).read_bytes()
        self.known = None

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, built lazily once per process."""
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def bare_model(self) -> Tokenizer:
        """The tokenizer without its normalizer and pre-tokenizer, which are no-ops for lowercase a-z words."""
        return Tokenizer(self.tokenizer.model)

    @cached_property
    def works_by_words(self) -> bool:
        """Whether per-word encoding matches full-text encoding on a probe of edge cases and all added tokens."""
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = _TOKENIZER_PROBE_TEXT + " ".join(
            f"{token} x{token}x" for token in added_tokens
        )
        return self._ids(probe) == self._encode_words(pa.array([probe]))[0].tolist()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: pa.Array, tokenizer: Tokenizer) -> None:
        ids, counts = [self.ids], [self.counts]
        for word_batch in batched(as_strings(words), _WORDS_PER_CALL):
            encoding = tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            counts.append(
                np.bincount(
                    np.array(encoding.word_ids, np.intp), minlength=len(word_batch)
                ).astype(np.int32)
            )
        self.ids, self.counts = np.concatenate(ids), np.concatenate(counts)
        self.known = pa.concat_arrays([self.known, words])

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching misses. Hash lookups are verified by comparing bytes."""
        if self.known is None or self.known.nbytes + self.ids.nbytes > MEMORY_BYTES:
            self.known, self.slots = pa.array([b""], pa.large_binary()), np.zeros(
                1 << _SLOT_BITS, np.int32
            )
            self.ids, self.counts = np.zeros(0, "<u4"), np.zeros(1, np.int32)
        slots = (TokenizedTexts(distinct_words).hashes >> 64 - _SLOT_BITS).view(
            np.int64
        )
        entries = self.slots[slots]
        misses = np.flatnonzero(pc.not_equal(self.known.take(entries), distinct_words))
        is_ascii_lower = np.asarray(
            pc.match_substring_regex(distinct_words.take(misses), "^[a-z]+$"), bool
        )
        for indices, tokenizer in (
            (misses[is_ascii_lower], self.bare_model),
            (misses[~is_ascii_lower], self.tokenizer),
        ):
            entries[indices] = self.slots[slots[indices]] = len(self.known) + np.arange(
                len(indices)
            )
            self._learn(distinct_words.take(indices), tokenizer)
        return entries

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(
            pc.replace_substring_regex(
                texts.cast(pa.large_binary()), "([a-z])([.,][ \n])", r"\1 \2"
            )
        )
        dict_encoded = words.spelled().dictionary_encode()
        entries = self._entries(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        counts = self.counts[entries][codes]
        ends = np.cumsum(self.counts)[entries][codes]
        return self.ids[concat_ranges(ends - counts, counts)], words.totals(
            counts
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.works_by_words:
            return self._encode_words(texts)
        encoded = [np.array(self._ids(text), "<u4") for text in as_strings(texts)]
        return np.concatenate([np.zeros(0, "<u4"), *encoded]), np.array(
            [len(ids) for ids in encoded], np.int64
        )


def _encode_and_split_batch(
    encoder: Broadcast, capacity: int, end_id: int, batch: pa.RecordBatch
) -> dict:
    ids, counts = encoder.value.encode(batch["text"])
    ids = np.insert(ids, np.cumsum(counts), end_id)
    counts = counts + 1
    n_pieces = -(-counts // capacity)
    doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    lengths = np.minimum(counts[doc_idx] - piece_idx * capacity, capacity)
    byte_offsets = np.append(0, np.cumsum(lengths)) * ids.itemsize
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "piece": piece_idx,
        "start": piece_idx * capacity,
        "length": lengths,
        "ids": pa.Array.from_buffers(
            pa.large_binary(),
            len(lengths),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        ),
    }


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split only the documents that are longer than ``capacity``.

    Returns one row per piece with only these columns: the integer ``doc_id``, the zero-based ``piece`` index, its
    ``start`` offset in the document, ``length``, and ``ids`` as little-endian uint32 values. A null or empty text
    yields one piece containing only ``end_id``. Null and duplicate document ids are handled by
    ``deduplicate_by_doc_id``. ``tokenizer_path`` defaults to a file in the ``TOKENIZER_DIR`` directory; the tokenizer
    is broadcast, so executors do not need the file.
    """
    encoder_bc = broadcast_with_code(docs.sparkSession, DocumentEncoder(tokenizer_path))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    texts_df = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    return flat_map_texts(
        texts_df,
        partial(_encode_and_split_batch, encoder_bc, capacity, end_id),
        schema,
        4 * SUB_BATCH_BYTES,
    )
