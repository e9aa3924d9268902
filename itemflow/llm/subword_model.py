"""A bag-of-subwords classifier, based on Joulin et al., "Bag of tricks for efficient text classification".

Each text is a bag of words and their character n-grams. Every subword is hashed to a row of a shared embedding table,
the embeddings in a bag are averaged, and the average feeds a linear softmax layer; both are trained jointly. An
unseen misspelling still shares most n-grams, and therefore most embeddings, with the correctly spelled word.

Only a few words in hundreds make a text toxic, so training from random embeddings would overfit to the other words.
Each embedding is therefore initialised from a confidence bound on its subword's counts, and decays towards that value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from itemflow.llm.support.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    slices_by_size,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from itemflow.llm.support.training import SEED, Adam, cross_entropy_gradient
from itemflow.llm.support.words import ALPHANUMERIC, Words, text_blocks, text_bytes

NGRAM_SIZES = np.array([3, 4, 5, 6, 7])
TABLE_BITS = 21
TABLE_ROWS = 1 << TABLE_BITS
# Pad every bag with this many blank subwords so that one suspicious n-gram cannot flag a short text as toxic.
BLANK_SUBWORDS = 200
# Informative subwords are rare, so mean embeddings are tiny. Scale them to a magnitude that trains well.
AVERAGE_SCALE = 200.0
# The z-score of the confidence bound used for initialisation, and a cap on what one text adds to a subword's count.
CAUTION, MAX_COUNT_PER_TEXT = 3.5, 4
STEEPNESS = 4
WARM_UP_STEPS, EPOCHS, BATCH_SIZE = 400, 3, 64
WARM_UP_RATE = 0.1
SOFTMAX_RATE = 0.02
EMBEDDING_RATE = 0.002
SOFTMAX_DECAY, EMBEDDING_DECAY = 1e-4, 0.01
# A word has about three subwords per byte, so long texts are hashed and counted in small chunks.
WORD_BYTES_AT_ONCE = 1 << 17
SUBWORDS_AT_ONCE = 1 << 18


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = text_bytes(
        pc.binary_join_element_wise("<", pc.utf8_lower(words), ">", "")
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_offsets = np.searchsorted(char_offsets, byte_offsets)
    lengths = np.diff(word_offsets)[:, None]
    widths = np.hstack([lengths, np.tile(NGRAM_SIZES, (len(words), 1))])
    counts = np.where(widths < lengths, lengths - widths + 1, 0)
    counts[:, 0] = 1
    starts = concat_ranges(
        np.repeat(word_offsets[:-1], widths.shape[1]), counts.ravel()
    )
    ends = starts + np.repeat(widths.ravel(), counts.ravel())
    hashes = window_hashes(
        data, char_offsets[starts], char_offsets[ends] - char_offsets[starts]
    )
    return (hashes >> (64 - TABLE_BITS)).astype(np.int32), counts.sum(axis=1)


def _word_blocks(words: pa.Array) -> list[pa.Array]:
    return [words[block] for block in text_blocks(words, WORD_BYTES_AT_ONCE)] or [words]


def subword_rows(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the embedding rows of each whole ``<word>`` and its character n-grams, and the row count per word."""
    return tuple(map(np.concatenate, zip(*map(_hash_subwords, _word_blocks(words)))))


@dataclass(frozen=True)
class SubwordBags:
    """Sparse subword counts: ``offsets[t]:offsets[t + 1]`` selects the ``rows`` and ``counts`` of text ``t``."""

    rows: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        """Count the subwords in each text. Very long texts are counted in chunks, so a row may repeat within a bag."""
        words = Words.of(texts, ALPHANUMERIC, lower=True)
        chunk_counts = [np.zeros((2, 0), np.int32)]
        vocab, token_ids = words.vocabulary()
        (rows, sizes), lengths = subword_rows(vocab), np.zeros(len(texts), np.int64)
        text_word_keys, term_freqs = np.unique(
            sizes_to_segment_ids(words.counts) << 32 | token_ids, return_counts=True
        )
        (text_ids, word_ids), starts = np.divmod(
            text_word_keys, 1 << 32
        ), sizes_to_offsets(sizes)
        subwords_per_text = np.bincount(text_ids, sizes[word_ids], len(texts)).astype(
            np.int64
        )
        for block in slices_by_size(subwords_per_text, SUBWORDS_AT_ONCE):
            indices = np.arange(*np.searchsorted(text_ids, [block.start, block.stop]))
            for chunk in map(
                indices.__getitem__,
                slices_by_size(sizes[word_ids[indices]], SUBWORDS_AT_ONCE),
            ):
                num_subwords = sizes[word_ids[chunk]]
                pairs = (
                    np.repeat(text_ids[chunk], num_subwords) << TABLE_BITS
                    | rows[concat_ranges(starts[word_ids[chunk]], num_subwords)]
                )
                pairs, inverse = np.unique(pairs, return_inverse=True)
                chunk_counts.append(
                    np.array(
                        [
                            pairs % TABLE_ROWS,
                            np.bincount(
                                inverse, np.repeat(term_freqs[chunk], num_subwords)
                            ),
                        ],
                        "i4",
                    )
                )
                lengths += np.bincount(pairs >> TABLE_BITS, minlength=len(texts))
        return cls(*np.hstack(chunk_counts), sizes_to_offsets(lengths))

    def take(self, indices: np.ndarray) -> SubwordBags:
        """Return the bags at the given indices."""
        lengths = np.diff(self.offsets)[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return SubwordBags(
            self.rows[entries], self.counts[entries], sizes_to_offsets(lengths)
        )

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value for every entry in its bag."""
        return np.repeat(text_values, np.diff(self.offsets))

    def shares(self) -> np.ndarray:
        """Return the weight of each entry in its bag's average."""
        return self.counts * self.spread(
            AVERAGE_SCALE / (segment_sums(self.counts, self.offsets) + BLANK_SUBWORDS)
        )

    def evidence(self, labels: np.ndarray) -> np.ndarray:
        """Return each entry's capped contribution to its row's clean and toxic counts."""
        capped_counts = np.minimum(self.counts, MAX_COUNT_PER_TEXT).astype(np.float32)
        is_toxic = self.spread(labels == 1)
        return np.column_stack([capped_counts * ~is_toxic, capped_counts * is_toxic])


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding table and a softmax layer over two classes, clean and toxic."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def averages(self, bags: SubwordBags) -> np.ndarray:
        """Return the average embedding of each bag."""
        return segment_sums(
            self.embeddings.take(bags.rows, axis=0) * bags.shares()[:, None],
            bags.offsets,
        )

    def softmax_gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return mean cross-entropy gradients for each toxic logit, and for the weights (with decay) and bias."""
        errors = cross_entropy_gradient(features @ self.weights + self.bias, labels)
        return errors[:, 1], [
            features.T @ errors + SOFTMAX_DECAY * self.weights,
            errors.sum(axis=0),
        ]

    def embedding_gradients(
        self, bags: SubwordBags, errors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse embedding gradient as the indices and values of its non-zero rows."""
        row_errors = np.bincount(bags.rows, bags.shares() * bags.spread(errors))
        rows = np.flatnonzero(row_errors != 0)
        return rows, np.outer(row_errors[rows], np.diff(self.weights))

    def scorer(self) -> Scorer:
        """Build a scorer with one scalar per row. The layer is linear, so it can be applied before averaging."""
        return Scorer(
            self.embeddings @ np.diff(self.weights)[:, 0].astype(np.float32),
            np.diff(self.bias)[0],
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.scorer().scores(texts)


@dataclass(frozen=True)
class Scorer:
    """An inference-only model: the bias and each embedding row's contribution to the log odds of toxicity."""

    margins: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        words = Words.of(texts, ALPHANUMERIC, lower=True)
        vocab, token_ids = words.vocabulary()
        hashed_blocks = map(_hash_subwords, _word_blocks(vocab))
        word_totals = np.hstack(
            [
                [segment_sums(self.margins.take(rows), sizes_to_offsets(size)), size]
                for rows, size in hashed_blocks
            ]
        )
        margins, sizes = (
            segment_sums(values.take(token_ids), words.offsets)
            for values in word_totals
        )
        return np.exp(
            -np.logaddexp(
                0, -self.bias - AVERAGE_SCALE * margins / (sizes + BLANK_SUBWORDS)
            )
        )


def log_prior(class_sizes: np.ndarray) -> np.ndarray:
    """Return log class counts smoothed with a 1% toxicity prior, so that a model without examples rejects nothing."""
    return np.log(class_sizes + [0.99, 0.01])


def _toxicity_association(counts: np.ndarray, base_rate: float) -> np.ndarray:
    """Score from 0 to 1 how far the Wilson lower bound on each row's toxic fraction exceeds the base rate.

    The score saturates quickly, so an insult seen a few times weighs nearly as much as one seen a thousand times.
    """
    (clean, toxic), z_squared = counts.T, CAUTION**2
    half_width = CAUTION * np.sqrt(
        clean * toxic / np.maximum(clean + toxic, 1) + z_squared / 4
    )
    excess = np.maximum(
        (toxic + z_squared / 2 - half_width) / (clean + toxic + z_squared) - base_rate,
        0,
    )
    return np.tanh(STEEPNESS * excess / (1 - base_rate))


def _toxic_share(counts: np.ndarray) -> float:
    return float((counts[:, 1].sum(dtype=float) + 1) / (counts.sum(dtype=float) + 2))


def init_model(
    counts: np.ndarray, class_sizes: np.ndarray, embeddings: np.ndarray
) -> ToxicityModel:
    """Initialise a model from each embedding row's counts in the clean and toxic examples.

    The initial values are added to ``embeddings`` in place to avoid copying the table.
    """
    base_rate = _toxic_share(counts)
    for chunk_embeddings, chunk_counts in zip(
        np.split(embeddings, 32), np.split(counts, 32)
    ):
        chunk_embeddings[:, 0] += _toxicity_association(chunk_counts, base_rate)
    weights = np.random.default_rng(SEED).normal(0, 0.1, (embeddings.shape[1], 2))
    return ToxicityModel(embeddings, weights, log_prior(class_sizes))


def _split_batches(indices: np.ndarray) -> list[np.ndarray]:
    return np.array_split(indices, -(-len(indices) // BATCH_SIZE))


def count_subwords(bags: SubwordBags, labels: np.ndarray) -> np.ndarray:
    """Return each embedding row's counts in the clean and toxic texts."""
    counts = np.zeros((2, TABLE_ROWS), np.float32)
    for batch in _split_batches(np.arange(len(labels))):
        batch_bags = bags.take(batch)
        for class_counts, increments in zip(
            counts, batch_bags.evidence(labels[batch]).T
        ):
            np.add.at(class_counts, batch_bags.rows, increments)
    return counts.T


def _self_contribution(
    model: ToxicityModel, counts: np.ndarray, bags: SubwordBags, labels: np.ndarray
) -> np.ndarray:
    """Return what each text's own counts add to its initial mean embedding. Unseen texts have no such leakage."""
    contributions = np.zeros((len(labels), len(model.weights)))
    base_rate = _toxic_share(counts)
    for batch in _split_batches(np.arange(len(labels))):
        batch_bags = bags.take(batch)
        leave_one_out = _toxicity_association(
            counts.take(batch_bags.rows, axis=0) - batch_bags.evidence(labels[batch]),
            base_rate,
        )
        contributions[batch, 0] = segment_sums(
            (model.embeddings[batch_bags.rows, 0] - leave_one_out)
            * batch_bags.shares(),
            batch_bags.offsets,
        )
    return contributions


def fit(
    model: ToxicityModel, counts: np.ndarray, bags: SubwordBags, labels: np.ndarray
) -> None:
    """Train a model from :func:`init_model` in place: first the softmax layer, then jointly with the embeddings."""
    leakage = _self_contribution(model, counts, bags, labels)
    indices = np.arange(len(labels))
    features = (
        np.vstack(
            [model.averages(bags.take(batch)) for batch in _split_batches(indices)]
        )
        - leakage
    )
    optimiser = Adam([model.weights, model.bias], WARM_UP_RATE, WARM_UP_STEPS)
    for _ in range(WARM_UP_STEPS):
        optimiser.update(model.softmax_gradients(features, labels)[1])

    initial_values = model.embeddings[:, 0].copy()
    squared_grad_sums = np.full(TABLE_ROWS, 1e-8, np.float32)
    rng = np.random.default_rng(SEED)
    batches = [
        batch
        for _ in range(EPOCHS)
        for batch in _split_batches(rng.permutation(indices))
    ]
    optimiser = Adam([model.weights, model.bias], SOFTMAX_RATE, len(batches))
    for batch in batches:
        batch_bags = bags.take(batch)
        errors, dense_grads = model.softmax_gradients(
            model.averages(batch_bags) - leakage[batch], labels[batch]
        )
        rows, embedding_grads = model.embedding_gradients(batch_bags, errors)
        optimiser.update(dense_grads)
        # Use row-wise AdaGrad so that rare subwords learn as fast as common ones.
        squared_grad_sums[rows] += np.einsum(
            "ij,ij->i", embedding_grads, embedding_grads
        )
        drift = model.embeddings.take(rows, axis=0)
        drift[:, 0] -= initial_values[rows]
        model.embeddings[rows] -= (
            EMBEDDING_RATE * embedding_grads / np.sqrt(squared_grad_sums[rows, None])
            + EMBEDDING_DECAY * drift
        )
