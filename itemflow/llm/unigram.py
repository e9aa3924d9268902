"""An exact word-level unigram model with add-one smoothing, used as a baseline for other language models.

A text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end token. The
vocabulary grows with the corpus, so it stays a DataFrame. The most frequent words, which cover most tokens
and all the hot keys, are broadcast, and only the remaining tokens are joined to the vocabulary.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.llm.support.arrays import to_list_array, sizes_to_offsets, segment_sums
from itemflow.llm.support.frames import Columns, map_text_blocks, make_text_udf
from itemflow.llm.support.words import Words
from itemflow.plans.materialize import saved

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""
MAX_BROADCAST_WORDS = 1 << 19
MAX_BROADCAST_WORD_BYTES = 48
BLOCK_BYTES = 6 << 20


@dataclass(frozen=True)
class UnigramModel:
    """A ``(token, count)`` table, with the total token count, vocabulary size and number of texts."""

    counts: DataFrame
    tokens: int
    distinct: int
    texts: int


def _count_tokens(block: pa.RecordBatch) -> Columns:
    distinct_words, word_indices = Words.of(block["text"], lower=True).vocabulary()
    return {
        "token": pa.concat_arrays([distinct_words, pa.array([END_TOKEN])]),
        "count": np.append(np.bincount(word_indices), len(block)),
    }


def train_unigram_model(docs: DataFrame) -> UnigramModel:
    """Count the tokens of every ``text``. Null texts are treated as empty, and rows are not deduplicated."""
    partial_counts = map_text_blocks(
        docs.select("text"), _count_tokens, "token string, count long", BLOCK_BYTES
    )
    counts = saved(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    end_token_count = F.sum(F.when(F.col("token") == END_TOKEN, F.col("count")))
    return UnigramModel(
        counts,
        *(
            total or 0
            for total in counts.agg(
                F.sum("count"), F.count("*"), end_token_count
            ).first()
        )
    )


def _get_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the most frequent short words, taking as many whole log2 count buckets as fit within ``limit``."""
    short_words = counts.where(F.octet_length("token") <= MAX_BROADCAST_WORD_BYTES)
    count_bucket = F.floor(F.log2("count"))
    min_bucket, num_words = math.inf, 0
    for bucket, bucket_size in sorted(
        short_words.groupBy(count_bucket).count().collect(), reverse=True
    ):
        num_words += bucket_size
        if num_words <= limit:
            min_bucket = bucket
    return short_words.where(count_bucket >= min_bucket).toArrow().combine_chunks()


def unigram_scores(
    docs: DataFrame,
    model: UnigramModel,
    *columns: Column | str,
    max_broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``columns``, ``n_tokens``, ``n_known`` (seen in training) and ``base_score`` for each row.

    The score is the sum of ``log10((count + 1) / (tokens + distinct + 1))`` over the tokens of the whole ``text``.
    A null or empty text has only the end token. Each row is scored independently, regardless of its id.
    """
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        _get_frequent_words(model.counts, max_broadcast_words)
    )

    def score_frequent_words(texts: pa.Array) -> Columns:
        words = Words.of(texts, lower=True)
        tokens = words.strings()
        counts = (
            vocab_broadcast.value["count"]
            .take(pc.index_in(tokens, vocab_broadcast.value["token"]))
            .fill_null(0)
            .to_numpy()
        )
        rare_tokens = to_list_array(
            tokens.filter(counts == 0),
            sizes_to_offsets(segment_sums(counts == 0, words.offsets)),
        )
        return {
            "words": words.counts,
            "logs": segment_sums(np.log10(counts + 1), words.offsets),
            "rare": rare_tokens,
        }

    lookup_result = make_text_udf(
        score_frequent_words, "words long, logs double, rare array<string>", BLOCK_BYTES
    )("text")
    lookups = docs.select(
        F.struct("doc_id", *columns).alias("given"), lookup_result.alias("found")
    )
    lookups = saved(
        lookups.select(
            F.monotonically_increasing_id().alias("row"), "given", "found.*"
        ),
        "token-lookups",
    )
    rare_scores = (
        lookups.select("row", F.explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    n_tokens = F.col("words") + 1
    frequent_scores = lookups.select(
        "row",
        "given",
        "words",
        "logs",
        (F.col("words") - F.size("rare")).alias("known"),
    )
    log_count_sum = (
        F.col("logs")
        + F.coalesce("rare_logs", F.lit(0.0))
        + math.log10(model.texts + 1)
    )
    return frequent_scores.join(rare_scores, "row", "left").select(
        "given.*",
        n_tokens.alias("n_tokens"),
        (
            F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(model.texts > 0)
        ).alias("n_known"),
        (
            log_count_sum - n_tokens * math.log10(model.tokens + model.distinct + 1)
        ).alias("base_score"),
    )
