"""Vectorized word tokenization for batches of texts, and NumPy helpers shared by several operators."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa


def _build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of its first matching pattern, or 0. A word is a run of one nonzero class."""
    matches_by_byte = (
        [bool(re.match(pattern, bytes([byte]))) for pattern in patterns]
        for byte in range(256)
    )
    return bytes(
        matches.index(True) + 1 if any(matches) else 0 for matches in matches_by_byte
    )


_NOT_SPACE = rb"[^\x20\x09-\x0D]"
_LETTER_OR_DIGIT = rb"[0-9A-Za-z\x80-\xFF]"

# Tokenization modes: split on whitespace; split on whitespace and ASCII punctuation; or keep punctuation as words.
WHITESPACE_DELIMITED = _build_byte_class_table(_NOT_SPACE)
ALPHANUMERIC = _build_byte_class_table(_LETTER_OR_DIGIT)
WITH_PUNCTUATION = _build_byte_class_table(_LETTER_OR_DIGIT, _NOT_SPACE)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + _HASH_MULTIPLIER
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def merge_ranges(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges per group, returning each merged range's first input index and its end.

    Positions must increase with the group id. Ranges with the same start keep their input order.
    """
    order = np.argsort(starts, kind="stable")
    running_max_end = np.maximum.accumulate(ends[order])
    is_new_range = np.ones(len(order), bool)
    is_new_range[1:] = (starts[order][1:] > running_max_end[:-1]) | (
        np.diff(group_ids[order]) != 0
    )
    return order[is_new_range], running_max_end[np.roll(is_new_range, -1)]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty bytes."""
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text. Nulls become empty strings, and invalid UTF-8 becomes replacement characters."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


class TokenizedTexts:
    """A batch of texts tokenized into words, which are indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` spans the word indices
    ``first[t]:first[t + 1]``. ``lower`` lowercases ASCII letters only, which preserves byte offsets.
    """

    def __init__(
        self,
        texts: pa.Array,
        byte_class_table: bytes = WHITESPACE_DELIMITED,
        lower: bool = False,
    ):
        raw_texts = as_bytes(texts)
        joined = b" ".join([b"", *raw_texts, b" " * 8])
        self.data = joined.lower() if lower else joined
        byte_classes = np.frombuffer(self.data.translate(byte_class_table), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        self.starts = boundaries[byte_classes[boundaries] != 0]
        self.ends = boundaries[byte_classes[boundaries - 1] != 0]
        self.text_starts = np.cumsum(np.array([0, *map(len, raw_texts)]) + 1)
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.leading_bytes(self.starts, lengths)
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = self.leading_bytes(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        np.add.at(hashes, word_indices, mix64(chunks ^ mix64(chunk_offsets)))
        return hashes

    def leading_bytes(
        self, offsets: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Read ``lengths`` bytes (at most eight) at each offset in ``data`` as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def positions(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert batch-wide word indices to positions within each word's text."""
        return word_indices - self.first[self.owners[word_indices]]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` by text."""
        return np.bincount(self.owners, values, len(self.counts))

    def windows(self, n: int) -> np.ndarray:
        """Return the start index of every word n-gram that lies within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - n + 1, 0))

    def window_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Only the hashes at the indices from ``windows`` are valid."""
        hashes = self.hashes.copy()
        for offset in range(1, n):
            hashes *= _HASH_MULTIPLIER
            hashes[:-offset] += self.hashes[offset:]
        return mix64(hashes)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return words_and_separators.take(np.arange(0, 2 * len(self), 2))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Two words have the same code if and only if they are equal."""
        return self.spelled().dictionary_encode().indices.to_numpy()

    def phrases(self, start_indices: np.ndarray, n: int) -> pa.Array:
        """Return the bytes of the n-gram at each of ``start_indices``, with one space after every word."""
        word_indices = (start_indices[:, None] + np.arange(n)).ravel()
        lengths = self.ends[word_indices] - self.starts[word_indices] + 1
        data = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[word_indices], lengths)
        ]
        offsets = np.append(0, np.cumsum(lengths))
        data[offsets[1:] - 1] = ord(" ")
        buffers = [None, pa.py_buffer(offsets[::n].copy()), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(start_indices), buffers)

    def cut_out(
        self, texts: pa.Array, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Remove sorted, disjoint word ranges from ``texts``, which must be the texts that were tokenized.

        The separator between a range and the next word is removed too. All other bytes are preserved.
        """
        if not len(starts):
            return texts
        text_indices = self.owners[starts]
        end_offsets = np.minimum(
            np.append(self.starts, len(self.data))[ends],
            self.text_starts[text_indices + 1] - 1,
        )
        bounds_by_text: dict[int, list[int]] = {}
        for text_idx, start, end in zip(text_indices, self.starts[starts], end_offsets):
            bounds_by_text.setdefault(text_idx, [0]).extend(
                [start - self.text_starts[text_idx], end - self.text_starts[text_idx]]
            )
        result = texts.cast(pa.large_binary()).to_pylist()
        for text_idx, bounds in bounds_by_text.items():
            result[text_idx] = b"".join(
                result[text_idx][start:end]
                for start, end in zip(bounds[::2], [*bounds[1::2], None])
            )
        return pa.array(result, pa.binary()).view(pa.string())
