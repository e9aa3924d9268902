"""Train a toxicity classifier on a corpus and use it to filter the corpus.

The examples stay on the executors, in shards of a few megabytes. The first pass counts subwords to give all shards
the same initial model. In the second pass each shard trains that model on its own texts, and the deltas are averaged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.shingle_bags import ShingleBags
from itemflow.llm.subword_model import (
    TABLE_ROWS,
    SubwordBags,
    Scorer,
    ToxicityModel,
    count_subwords,
    fit,
    log_prior,
    init_model,
)
from itemflow.llm.support.arrays import sizes_to_offsets, concat_ranges, segment_sums
from itemflow.llm.support.frames import Columns, make_text_udf, with_struct_fields
from itemflow.llm.support.memory import release_free_memory
from itemflow.llm.support.parcels import PACKED_RECORD_FIELDS
from itemflow.llm.support.slots import SlotAggregator
from itemflow.llm.support.training import map_shards, sample_per_label
from itemflow.plans.materialize import saved

THRESHOLD = 0.3
# Examples are near-duplicates if their FAMILY_HASHES smallest shingle hashes match, at FAMILY_WORDS words per shingle.
FAMILY_HASHES, FAMILY_WORDS = 2, 5
# Target text size per shard, subject to each shard having enough examples to fit a softmax.
SHARD_BYTES, MIN_SHARD_EXAMPLES = 2 << 20, 200


def _compute_family_hash(texts: pa.Array) -> Columns:
    bags = ShingleBags.of(texts, FAMILY_WORDS)
    signature_sizes = np.minimum(bags.sizes, FAMILY_HASHES)
    return {
        "family": segment_sums(
            bags.shingles[concat_ranges(bags.offsets[:-1], signature_sizes)],
            sizes_to_offsets(signature_sizes),
        ).view(np.int64)
    }


def _labelled_bags(shard: pa.Table) -> tuple[SubwordBags, np.ndarray]:
    return SubwordBags.of(shard["text"].combine_chunks()), shard["label"].to_numpy()


def _zero_table(width: int) -> np.ndarray:
    return np.zeros((TABLE_ROWS, width), np.float32)


def _softmax_rows(model: ToxicityModel) -> np.ndarray:
    """Pack the softmax weights and bias into four extra rows so they are averaged with the embedding table."""
    return np.vstack(
        [model.weights.T, np.outer(model.bias, np.ones(len(model.weights)))]
    )


def _fit(examples: DataFrame, dimensions: int) -> tuple[ToxicityModel, np.ndarray]:
    """Fit a model on ``(lot, label, text)`` rows and return it with the sizes of the two classes."""
    totals = examples.agg(
        F.count_if(F.col("label") == 0), F.sum("label"), F.sum(F.octet_length("text"))
    ).first()
    class_sizes = np.array([size or 0 for size in totals[:2]])
    text_bytes = totals[2] or 0
    if not class_sizes.all():
        return (
            init_model(_zero_table(2), class_sizes, _zero_table(dimensions)),
            class_sizes,
        )
    num_shards = max(
        min(
            math.ceil(text_bytes / SHARD_BYTES),
            int(class_sizes.sum()) // MIN_SHARD_EXAMPLES,
        ),
        1,
    )
    count_aggregator = SlotAggregator(TABLE_ROWS, 2)
    delta_aggregator = SlotAggregator(TABLE_ROWS + 4, dimensions, np.float16)

    def count_shard_subwords(shard: pa.Table) -> pa.RecordBatch:
        shard_counts = count_subwords(*_labelled_bags(shard))
        rows = np.flatnonzero(shard_counts.sum(axis=1))
        return count_aggregator.parcels(rows, shard_counts[rows])

    def train_shard(shard: pa.Table) -> pa.RecordBatch:
        bags, labels = _labelled_bags(shard)
        rows = np.flatnonzero(np.bincount(bags.rows))
        release_free_memory()
        model = init_model(counts_broadcast.value, class_sizes, _zero_table(dimensions))
        initial_params = np.vstack(
            [model.embeddings[rows], _softmax_rows(model)], dtype=np.float32
        )
        fit(model, counts_broadcast.value, bags, labels)
        trained_params = np.vstack(
            [model.embeddings[rows], _softmax_rows(model)], dtype=np.float32
        )
        return delta_aggregator.parcels(
            np.append(rows, TABLE_ROWS + np.arange(4)), trained_params - initial_params
        )

    subword_counts = count_aggregator.collect(
        map_shards(examples, num_shards, count_shard_subwords, PACKED_RECORD_FIELDS)
    )
    counts_broadcast = examples.sparkSession.sparkContext.broadcast(subword_counts)
    mean_delta = delta_aggregator.collect(
        map_shards(examples, num_shards, train_shard, PACKED_RECORD_FIELDS)
    )
    mean_delta /= num_shards
    counts_broadcast.destroy()
    embeddings, weight_delta, bias_delta = np.split(
        mean_delta, [TABLE_ROWS, TABLE_ROWS + 2]
    )
    initial_model = init_model(subword_counts, class_sizes, embeddings)
    return (
        ToxicityModel(
            embeddings,
            initial_model.weights + weight_delta.T,
            initial_model.bias + bias_delta[:, 0],
        ),
        class_sizes,
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 12_000, dimensions: int = 4
) -> ToxicityModel:
    """Train on all subwords of at most ``max_examples`` documents labelled in ``labels(doc_id, toxic)``.

    Null ids and null labels are ignored, and a document with conflicting labels counts as toxic.
    Exact duplicates are removed before sampling, so repeating a text has no effect, and most near-duplicates are
    removed from the sample. Without examples of both classes the model gives every text the same score. No text
    leaves the executors: only the fixed-size table is collected.
    """
    release_free_memory()
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).cast("int").alias("label")
    )
    hashed_docs = docs.select("doc_id", "text", F.xxhash64("text").alias("lot"))
    doc_labels = saved(
        doc_labels.join(hashed_docs, "doc_id")
        .groupBy("label", "lot")
        .agg(F.min("doc_id").alias("doc_id")),
        "marks",
    )
    sampled_labels = F.broadcast(
        sample_per_label(doc_labels, F.col("lot"), max_examples)
    )
    examples = with_struct_fields(
        hashed_docs.join(sampled_labels, ["doc_id", "lot"]),
        make_text_udf(_compute_family_hash, "family long")("text"),
    )
    representative = F.min_by(F.struct("lot", "text"), "lot").alias("example")
    examples = saved(
        examples.groupBy("label", "family")
        .agg(representative)
        .select("label", "example.*"),
        "examples",
    )
    (model, sample_counts), corpus_counts = _fit(examples, dimensions), dict(
        doc_labels.groupBy("label").count().collect()
    )
    # The sample over-represents the minority class. Correct the bias to calibrate scores to the corpus prior.
    model.bias[:] += log_prior(
        np.array([corpus_counts.get(0, 0), corpus_counts.get(1, 0)])
    ) - log_prior(sample_counts)
    release_free_memory()
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the column ``toxicity``: the probability, from 0 to 1, that the whole ``text`` is toxic.

    Every row is scored by its text alone, without a shuffle. A null or empty text gets the score of an empty bag.
    """
    scorer = model.scorer()
    params_broadcast = docs.sparkSession.sparkContext.broadcast(
        (scorer.margins, scorer.bias)
    )
    score_udf = make_text_udf(
        lambda texts: {"toxicity": Scorer(*params_broadcast.value).scores(texts)},
        "toxicity double",
    )
    return with_struct_fields(docs, score_udf("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, preserving all input columns."""
    scored = with_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("toxicity") < threshold).select("row.*")
