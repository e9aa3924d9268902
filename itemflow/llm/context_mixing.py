"""Score texts by their compressed size under a context-mixing model trained on the corpus.

Training scans every byte of the corpus and aggregates it into a table of n-gram counts, which grows with the corpus.
Tasks use that table to populate the predictors' hashed counters, then train one mixer per shard with online learning;
the per-shard mixers are averaged. Only the counters, sized by the number of n-grams, and the mixer are collected.
The same scan counts the long contexts, and a second scan finds their repeated continuations, which stay in a DataFrame.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.llm.bit_mixer import ByteStream, Mixer, get_counter_indices, short_counts
from itemflow.llm.corpus_recall import (
    MIN_OCCURRENCES,
    ContextAnchors,
    apply_continuations,
    find_repeated_continuations,
    with_recollections,
)
from itemflow.llm.support.arrays import mix64, concat_ranges
from itemflow.llm.support.frames import (
    Columns,
    map_text_blocks,
    make_text_udf,
    with_struct_fields,
)
from itemflow.llm.support.memory import releasing_memory
from itemflow.llm.support.parcels import PACKED_RECORD_FIELDS
from itemflow.llm.support.slots import SlotAggregator
from itemflow.plans.materialize import saved

BLOCK_BYTES = 3 << 20
GRAMS_PER_SHARD = 200_000
GRAMS_PER_BATCH = 1 << 15
# Each n-gram adds four or five new contexts of two counters each, so this keeps the table's load factor near 1/8.
COUNTERS_PER_GRAM = 72
MIN_COUNTERS, MAX_COUNTERS = 1 << 16, 1 << 29
SCORE_FIELDS = (
    "n_bytes long, bits double, bits_per_byte double, log10_probability double"
)


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model: broadcast short-context counters, the mixer, and a DataFrame of long-context continuations."""

    counts: Broadcast
    mixer: Mixer
    sequels: DataFrame


def _extract_grams_and_contexts(block: pa.RecordBatch) -> Columns:
    """Return the n-gram counts for a block of texts, followed by one row for each anchor's context."""
    stream = ByteStream.of(block["text"])
    grams, counts = np.unique(
        stream.grams(concat_ranges(stream.starts, stream.lengths)), return_counts=True
    )
    anchors = ContextAnchors.of(stream)
    return {
        "key": np.concatenate([grams.view(np.int64), anchors.contexts]),
        "is_gram": np.repeat([True, False], [len(grams), len(anchors.places)]),
        "count": np.pad(counts, (0, len(anchors.places)), constant_values=1),
    }


def _build_count_table(grams: DataFrame, table_size: int) -> np.ndarray:
    aggregator = SlotAggregator(table_size)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[start : start + GRAMS_PER_BATCH]
                for start in range(0, len(batch), GRAMS_PER_BATCH)
            ):
                indices = get_counter_indices(
                    rows["gram"].to_numpy().view(np.uint64), table_size
                )
                unique_indices, inverse = np.unique(
                    indices.ravel(), return_inverse=True
                )
                yield aggregator.parcels(
                    unique_indices,
                    np.bincount(
                        inverse, np.repeat(rows["count"].to_numpy(), indices[0].size)
                    ),
                )

    return aggregator.collect(
        grams.mapInArrow(
            releasing_memory(compute_partial_counts), PACKED_RECORD_FIELDS
        ),
        short_counts,
    ).ravel()


def _train_mixer(grams: DataFrame, counts: Broadcast) -> Mixer:
    untrained = Mixer.untrained()
    num_shards = math.ceil(grams.count() / GRAMS_PER_SHARD)
    if not num_shards:
        return untrained

    def train_shard(shard: pa.Table) -> pa.Table:
        values = shard["gram"].to_numpy().view(np.uint64)
        mixer = Mixer.untrained()
        order = np.argsort(mix64(values))
        mixer.learn(counts.value, values[order], shard["count"].to_numpy()[order])
        parameters = np.append(mixer.weights, mixer.corrections)
        return pa.table({"parameter": np.arange(len(parameters)), "value": parameters})

    sharded = grams.withColumn(
        "shard", F.pmod(F.xxhash64("gram"), F.lit(num_shards))
    ).groupBy("shard")
    shard_parameters = sharded.applyInArrow(train_shard, "parameter long, value float")
    means = (
        shard_parameters.groupBy("parameter")
        .agg(F.avg("value").cast("float").alias("value"))
        .toArrow()
    )
    weights, corrections = np.split(
        means.sort_by("parameter")["value"].to_numpy(), [untrained.weights.size]
    )
    return Mixer(weights.reshape(untrained.weights.shape), corrections)


def train_context_mixing_model(
    docs: DataFrame, max_counters: int = MAX_COUNTERS
) -> ContextMixingModel:
    """Train on the full ``text`` of every row, sizing the hashed counter table by the number of distinct n-grams.

    Every task holds the table in memory, at two bytes per counter. Its size is capped at ``max_counters`` (1 GiB by
    default). At the cap, all contexts are still counted, but hash collisions become more frequent.

    Null text is treated as empty, and duplicate rows are each counted. A model trained on no rows assigns eight bits
    to each byte that cannot be predicted from the text itself.
    """
    if not MIN_COUNTERS <= max_counters <= 1 << 32:
        raise ValueError(f"max_counters must be between {MIN_COUNTERS} and 2 ** 32")
    partial_counts = map_text_blocks(
        docs.select("text"),
        _extract_grams_and_contexts,
        "key long, is_gram boolean, count long",
        BLOCK_BYTES,
    )
    key_counts = partial_counts.groupBy("key", "is_gram").agg(
        F.sum("count").alias("count")
    )
    is_gram = F.col("is_gram")
    key_counts = saved(
        key_counts.where(is_gram | (F.col("count") >= MIN_OCCURRENCES)), "sightings"
    )
    grams = key_counts.where(is_gram).select(F.col("key").alias("gram"), "count")
    continuations = find_repeated_continuations(
        docs, key_counts.where(~is_gram).withColumnRenamed("key", "context")
    )
    table_size = min(max(COUNTERS_PER_GRAM * grams.count(), MIN_COUNTERS), max_counters)
    counts = docs.sparkSession.sparkContext.broadcast(
        _build_count_table(grams, table_size)
    )
    return ContextMixingModel(counts, _train_mixer(grams, counts), continuations)


def code_length(
    text: Column | str,
    model: ContextMixingModel,
    continuations: Column | str | None = None,
) -> Column:
    """Return a struct column of ``SCORE_FIELDS`` with the code length of the full text under the model.

    Text is normalized by lowercasing A-Z, joining words with a single space and appending a terminator byte, which is
    included in ``n_bytes``. Null or blank text consists of only that byte. Passages repeated in the training corpus
    are matched only when ``continuations``, the column added by ``with_recollections``, is provided.
    """
    mixer, counts = model.mixer, model.counts

    def score_texts(
        texts: pa.Array, batch_continuations: pa.ListArray | None = None
    ) -> Columns:
        stream = ByteStream.of(texts)
        states = stream.match_states()
        if batch_continuations is not None:
            apply_continuations(states, stream, batch_continuations.flatten())
        bits = mixer.code_lengths(counts.value, stream, states)
        return {
            "n_bytes": stream.lengths,
            "bits": bits,
            "bits_per_byte": bits / stream.lengths,
            "log10_probability": -bits * math.log10(2),
        }

    return make_text_udf(score_texts, SCORE_FIELDS, BLOCK_BYTES)(
        text, *([] if continuations is None else [continuations])
    )


def with_code_length(
    docs: DataFrame, model: ContextMixingModel, long_contexts: bool = True
) -> DataFrame:
    """Add or replace the :func:`code_length` fields. Scores depend only on a row's text, so duplicates score the same.

    Disabling ``long_contexts`` avoids all shuffles, but passages repeated in the corpus then score much like other text.
    """
    if not long_contexts:
        return with_struct_fields(docs, code_length("text", model))
    temp_col = f"recalled_{uuid.uuid4().hex}"
    return with_struct_fields(
        with_recollections(docs, model.sequels, temp_col),
        code_length("text", model, temp_col),
    ).drop(temp_col)
