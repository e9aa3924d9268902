"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. The network applies a byte embedding, convolution filters of several
widths, max pooling and a softmax classifier. The predicted language is the one with the highest mean probability over
all of the text's windows. Byte-level input needs no tokenizer and covers every script.

Training runs on the executors using local SGD with model averaging (Stich, 2019). Windows from the sampled texts are
randomly assigned to rounds and shards. In each round, all shards start from the same model and their trained weights
are averaged.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.support.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from itemflow.llm.support.frames import Columns, make_text_udf, with_struct_fields
from itemflow.llm.support.training import (
    SEED,
    Adam,
    cross_entropy_gradient,
    map_shards,
    sample_per_label,
    softmax,
)
from itemflow.llm.support.words import text_bytes
from itemflow.plans.materialize import saved

UNDETERMINED = "und"
LETTER = r"\p{L}"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
DIMENSIONS = 8
STEPS, BATCH_SIZE, LEARNING_RATE = 600, 64, 0.02
ROUNDS, SHARD_WINDOWS = 4, 10_000
# This byte never occurs in valid UTF-8.
PADDING = 0xFF

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters are stored as columns of one matrix, with the narrower ones zero-padded.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * DIMENSIONS)[:, None]
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH) * DIMENSIONS
)


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into padded windows. Return the windows, byte count per window and window count per text."""
    data, offsets = text_bytes(texts)
    counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_ids = sizes_to_segment_ids(counts)
    sizes = np.minimum(
        np.diff(offsets)[text_ids] - WINDOW_BYTES * concat_ranges(0, counts),
        WINDOW_BYTES,
    )
    windows = np.full(
        (len(text_ids), WINDOW_BYTES + _MAX_FILTER_WIDTH - 1), PADDING, np.uint8
    )
    windows[np.arange(windows.shape[1]) < sizes[:, None]] = data
    return windows, sizes, counts


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier, consisting of its language labels and network parameters."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def layers(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as :meth:`gradients`."""
        return [self.embeddings, self.filters, self.weights, self.bias]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter activations, both indexed by position and window."""
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::DIMENSIONS
        ]
        patches = np.ascontiguousarray(patches.transpose(1, 0, 2))
        return patches, (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return one logit per window and language."""
        return self._convolve(windows)[1].max(axis=0) @ self.weights + self.bias

    def gradients(
        self,
        windows: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray | float = 1,
    ) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss, weighting windows by ``sample_weights``."""
        patches, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)
        pooled = activations.max(axis=0)
        grad_logits = cross_entropy_gradient(pooled @ self.weights + self.bias, targets)
        grad_logits *= np.reshape(sample_weights, (-1, 1))
        grad_pooled = grad_logits @ self.weights.T
        window_ids = np.arange(len(windows))[:, None]
        # With max pooling, only the bytes at a filter's maximum activation affect the output.
        active_bytes = windows[
            window_ids[..., None],
            max_positions[..., None] + np.arange(_MAX_FILTER_WIDTH),
        ].ravel()
        grad_embedded = (grad_pooled[..., None] * self.filters.T).reshape(
            -1, DIMENSIONS
        )
        return [
            np.column_stack(
                [np.bincount(active_bytes, column, 256) for column in grad_embedded.T]
            ),
            np.einsum("wfi,wf->if", patches[max_positions, window_ids], grad_pooled)
            * _FILTER_MASK,
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def identify(self, texts: pa.Array) -> Columns:
        """Return the most likely language of each full text and its probability."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "lang_score": np.zeros(len(texts)),
            }
        windows, sizes, counts = byte_windows(texts)
        logits = np.empty((len(windows), len(self.languages)))
        for start in range(0, len(windows), BATCH_SIZE):
            logits[start : start + BATCH_SIZE] = self.logits(
                windows[start : start + BATCH_SIZE]
            )
        scores = segment_sums(
            softmax(logits) * sizes[:, None], sizes_to_offsets(counts)
        )
        has_letter = pc.match_substring_regex(texts, LETTER).fill_null(False)
        return {
            "lang_pred": pc.if_else(
                has_letter,
                pa.array(self.languages).take(scores.argmax(axis=1)),
                UNDETERMINED,
            ),
            "lang_score": pc.if_else(
                has_letter, scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1), 0.0
            ),
        }


def _init_model(languages: tuple[str, ...]) -> LanguageIdentifier:
    rng = np.random.default_rng(SEED)
    layers = [
        rng.normal(0, 0.3, (256, DIMENSIONS)),
        rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK,
        rng.normal(0, 0.1, (_FILTER_MASK.shape[1], len(languages))),
        np.zeros(len(languages)),
    ]
    return LanguageIdentifier(
        languages, *(layer.astype(np.float32) for layer in layers)
    )


def _train_shard(
    start: LanguageIdentifier, min_steps: int, shard: pa.Table
) -> pa.RecordBatch:
    """Train a copy of ``start`` on a shard for enough full epochs to reach ``min_steps``, and return its weights."""
    model = LanguageIdentifier(
        start.languages, *(layer.copy() for layer in start.layers)
    )
    windows = byte_windows(shard["window"].combine_chunks())[0]
    sample_weights = shard["emphasis"].to_numpy()
    targets = pc.index_in(shard["label"], pa.array(model.languages)).to_numpy()
    sample_weights = sample_weights / sample_weights.mean()
    rng = np.random.default_rng(SEED)
    num_epochs = math.ceil(min_steps * BATCH_SIZE / len(shard))
    order = np.concatenate([rng.permutation(len(shard)) for _ in range(num_epochs)])
    batches = np.array_split(order, len(order) // BATCH_SIZE)
    optimizer = Adam(model.layers, LEARNING_RATE, len(batches))
    for batch in batches:
        optimizer.update(
            model.gradients(windows[batch], targets[batch], sample_weights[batch])
        )
    values = np.concatenate([layer.ravel() for layer in model.layers])
    return pa.record_batch({"parameter": np.arange(len(values)), "value": values})


def _train_round(
    model: LanguageIdentifier, windows: DataFrame, num_shards: int, steps: int
) -> LanguageIdentifier:
    shard_weights = map_shards(
        windows,
        num_shards,
        partial(_train_shard, model, steps),
        "parameter long, value float",
    )
    means = (
        shard_weights.groupBy("parameter")
        .agg(F.avg("value").cast("float").alias("value"))
        .toArrow()
    )
    parts = np.split(
        means.sort_by("parameter")["value"].to_numpy(),
        np.cumsum([layer.size for layer in model.layers]),
    )
    return LanguageIdentifier(
        model.languages,
        *(part.reshape(layer.shape) for part, layer in zip(parts, model.layers)),
    )


def _training_windows(docs: DataFrame, max_examples: int) -> DataFrame:
    """Return each ``window`` of the sampled texts. Texts are weighted by sqrt(length) so long ones do not dominate."""
    labelled = docs.where(F.col("text").rlike(LETTER)).select(
        F.col("lang").alias("label"),
        F.xxhash64("text").alias("lot"),
        F.col("text").cast("binary").alias("raw"),
    )
    sampled_keys = F.broadcast(
        sample_per_label(labelled.drop("raw"), F.col("lot"), max_examples)
    )
    texts = labelled.join(sampled_keys, ["label", "lot"]).dropDuplicates(
        ["label", "lot"]
    )
    starts = F.sequence(F.lit(1), F.length("raw"), F.lit(WINDOW_BYTES))
    windows = F.transform(starts, lambda start: F.substring("raw", start, WINDOW_BYTES))
    windowed = texts.select(
        "label",
        "lot",
        (F.size(starts) ** -0.5).alias("emphasis"),
        windows.alias("windows"),
    )
    windowed = windowed.select(
        "label", "lot", "emphasis", F.posexplode("windows").alias("place", "window")
    )
    return saved(
        windowed.withColumn("lot", F.xxhash64("lot", "place")).drop("place"),
        "training-windows",
    )


def train_language_identifier(
    docs: DataFrame, max_examples: int = 10_000, steps: int = STEPS
) -> LanguageIdentifier:
    """Train a model on up to ``max_examples`` untruncated texts, sampled evenly across ``lang`` values.

    Rows with a null language or no letters are excluded, and duplicate rows are counted once. Training runs for at
    least ``steps`` steps; increase this when there are many languages. Only the model weights leave the executors.
    """
    windows = _training_windows(docs, max_examples)
    label_counts = dict(windows.groupBy("label").count().collect())
    model = _init_model(tuple(sorted(label_counts)))
    num_tasks = max(sum(label_counts.values()) // SHARD_WINDOWS, 1)
    num_rounds = min(num_tasks, ROUNDS) if len(label_counts) > 1 else 0
    for round_index in range(num_rounds):
        round_windows = windows.where(F.pmod("lot", F.lit(num_rounds)) == round_index)
        model = _train_round(
            model, round_windows, num_tasks // num_rounds, math.ceil(steps / num_rounds)
        )
    return model


def with_language(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add or replace ``lang_pred``, the predicted language of the full ``text``, and ``lang_score``, its probability.

    Each row is classified from its text alone, without a shuffle. Texts that are null or contain no letters get ``und``
    with a score of 0, as do all texts if the model had no training examples. Ties are broken alphabetically.
    """
    return with_struct_fields(
        docs,
        make_text_udf(model.identify, "lang_pred string, lang_score double")("text"),
    )
