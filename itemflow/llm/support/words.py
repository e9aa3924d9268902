"""Vectorised word splitting for Arrow text columns, without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from itemflow.llm.support.arrays import (
    GOLDEN_RATIO_64,
    eight_byte_view,
    mix64,
    sizes_to_offsets,
    slices_by_size,
    concat_ranges,
    segment_sums,
)

# Tasks process this much text at a time, which bounds memory usage and keeps arrays in the CPU cache.
BLOCK_BYTES = 1 << 20
TEXTS_PER_BLOCK = 2048

# Lookup tables of word bytes: anything but ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of at most ``max_bytes`` and ``TEXTS_PER_BLOCK`` texts. An oversized text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slices_by_size(np.maximum(sizes, max_bytes // TEXTS_PER_BLOCK), max_bytes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from bytes and offsets; the inverse of :func:`text_bytes`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans the words from ``offsets[t]`` up to
    ``offsets[t + 1]``, and ``byte_offsets`` delimits its bytes in the same way.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NON_SPACE, lower: bool = False
    ) -> Words:
        """Split texts into maximal runs of ``alphabet`` bytes. ``lower`` lowercases ASCII letters only."""
        data, byte_offsets = text_bytes(texts)
        raw = data.tobytes().lower() if lower else data.tobytes()
        in_word = np.frombuffer(raw.translate(alphabet), bool)
        is_boundary = np.ones(len(raw) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[byte_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        offsets = np.searchsorted(starts, byte_offsets)
        return cls(
            np.frombuffer(raw, np.uint8), byte_offsets, in_word, starts, ends, offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        return texts_from_bytes(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        )

    def vocabulary(self) -> tuple[pa.StringArray, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, computed in eight-byte chunks."""
        view = eight_byte_view(self.data)
        lengths = self.ends - self.starts

        def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            bytes_left = bytes_left.astype(np.uint64)
            return mix64(
                mix64(view[positions] << (64 - 8 * np.minimum(bytes_left, 8)))
                + bytes_left * GOLDEN_RATIO_64
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        num_tail_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_words] += segment_sums(
            tail_hashes, sizes_to_offsets(num_tail_chunks)
        )
        return hashes
