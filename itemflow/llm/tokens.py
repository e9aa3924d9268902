"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from itemflow.llm.support.arrays import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from itemflow.llm.support.frames import arrow_schema
from itemflow.llm.support.memory import releasing_memory
from itemflow.llm.support.words import Words, text_blocks

PIECE_FIELDS = "doc_id long, piece int, start long, length long, token_ids binary"
TOKEN_ID = np.dtype("<u4")
BLOCK_BYTES = 4 << 20
MAX_REMEMBERED_WORDS = 1 << 20

_WORDS_PER_CALL = 256
# Letters that lowercase to a single letter, so a tokenizer treats a run of them as one word.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-įα-ωА-я]+"
_PROBE_TEXT = " It's  One,\ttwo.\n\n34 5 (Fünf) . . SIX\r\n"

# The concatenated token ids of several texts, and the token count of each text.
_Encoded = tuple[np.ndarray, np.ndarray]


def _encode_by_distinct_words(
    texts: pa.Array, encode_words: Callable[[pa.Array], _Encoded]
) -> _Encoded:
    words = Words.of(texts)
    distinct_words, word_indices = words.vocabulary()
    ids, sizes = encode_words(distinct_words)
    return ids[
        concat_ranges(sizes_to_offsets(sizes)[word_indices], sizes[word_indices])
    ], segment_sums(sizes[word_indices], words.offsets)


class Encoder:
    """Apply a tokenizer to Arrow text columns.

    Subword merging is by far the most expensive step. If the tokenizer uses an end-of-word suffix and ignores
    whitespace and case, a text's ids are the concatenation of its words' ids, so each distinct word is encoded
    once and cached. Any other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self._by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._by_word = _encode_by_distinct_words(
                pa.array([_PROBE_TEXT]), self._encode_words
            )[0].tolist() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> _Encoded:
        """Return the concatenated token ids, without added special tokens, and the token count of each text."""
        if self._by_word:
            return _encode_by_distinct_words(texts, self._encode_words)
        return self._encode_each(texts.fill_null("").to_pylist())

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: list[str]) -> _Encoded:
        ids = [self._ids(text) for text in texts]
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID), np.fromiter(
            map(len, ids), np.int64
        )

    def _encode_plain(self, words: pa.Array) -> _Encoded:
        """Encode alphabetic words in one tokenizer call, then recover word boundaries from the end-of-word tokens."""
        ids = np.array(
            self._ids(
                pc.binary_join(to_list_array(words, np.array([0, len(words)])), " ")[
                    0
                ].as_py()
            ),
            TOKEN_ID,
        )
        sizes = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return (
            (ids, sizes)
            if len(sizes) == len(words)
            else self._encode_each(words.to_pylist())
        )

    def _encode_words(self, words: pa.Array) -> _Encoded:
        """Normalize and encode words. Treating ``Word,`` as ``word`` plus a comma leaves a third fewer words to merge."""
        normalized = pc.replace_substring(
            pc.replace_substring(pc.ascii_lower(words), ",", " ,"), ".", " ."
        )
        can_normalize = pc.match_substring_regex(words, f"^{_LETTERS}[.,]?$")
        return _encode_by_distinct_words(
            pc.if_else(can_normalize, normalized, words), self._look_up
        )

    def _forget(self) -> None:
        self._words, self._tokens, self._sizes = (
            pa.array([], pa.string()),
            np.zeros(0, TOKEN_ID),
            np.zeros(0, np.int64),
        )

    def _look_up(self, words: pa.Array) -> _Encoded:
        """Return the cached encodings of distinct words, first encoding and caching any misses."""
        if (
            len(self._words) > MAX_REMEMBERED_WORDS
            or self._words.nbytes > 16 * MAX_REMEMBERED_WORDS
        ):
            self._forget()
        cache_indices = np.full(len(words), -1)
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = pc.match_substring_regex(
            words.take(misses), f"^{_LETTERS}$"
        ).to_numpy(zero_copy_only=False)
        alpha_words = words.take(misses[is_alpha])
        other_words = words.take(misses[~is_alpha])
        cache_indices[np.append(misses[is_alpha], misses[~is_alpha])] = len(
            self._words
        ) + np.arange(len(misses))
        encoded_batches = [
            self._encode_plain(alpha_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(alpha_words), _WORDS_PER_CALL)
        ]
        encoded_batches.append(self._encode_each(other_words.to_pylist()))
        self._words = pa.concat_arrays([self._words, alpha_words, other_words])
        self._tokens, self._sizes = map(
            np.concatenate, zip((self._tokens, self._sizes), *encoded_batches)
        )
        return (
            self._tokens[
                concat_ranges(
                    sizes_to_offsets(self._sizes)[cache_indices],
                    self._sizes[cache_indices],
                )
            ],
            self._sizes[cache_indices],
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split into chunks of ``capacity`` tokens plus a remainder.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. Each chunk has ``doc_id``, its index
    ``piece``, the ``start`` and ``length`` of its ids in the document, and ``token_ids`` as little-endian
    unsigned 32-bit integers. A null or empty text yields only the EOS token. Each row is treated as a separate
    document, even if its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path).to_str()
    )
    schema = arrow_schema(PIECE_FIELDS)

    @releasing_memory
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            for block in text_blocks(batch["text"], BLOCK_BYTES):
                ids, sizes = encoder.encode(batch["text"][block])
                ids = np.insert(ids, np.cumsum(sizes), eos_token_id)
                sizes = sizes + 1
                chunk_counts = -(-sizes // capacity)
                doc_indices = sizes_to_segment_ids(chunk_counts)
                chunk_indices = concat_ranges(0, chunk_counts)
                lengths = np.minimum(
                    sizes[doc_indices] - chunk_indices * capacity, capacity
                )
                offsets = (sizes_to_offsets(lengths) * TOKEN_ID.itemsize).astype(
                    np.int32
                )
                packed_ids = pa.Array.from_buffers(
                    pa.binary(),
                    len(doc_indices),
                    [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
                )
                doc_ids = batch["doc_id"][block].take(doc_indices)
                yield pa.record_batch(
                    [
                        doc_ids,
                        chunk_indices,
                        chunk_indices * capacity,
                        lengths,
                        packed_ids,
                    ],
                    schema=schema,
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, PIECE_FIELDS
    )
