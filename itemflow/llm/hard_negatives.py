"""Hard negative mining for contrastive training: find rows of another label that score nearly as high as a positive.

Anchors and candidates are both hash-partitioned into blocks of bounded size, regardless of their labels or values, and
each anchor block is clustered once. Each task searches one candidate block for one anchor block (see ``shared_lists``),
and Spark merges the per-block top-k results. The search runs twice: first for the positives, then for the score band
below each positive. Results are exact, and nothing is collected or broadcast.

Candidates are shuffled only once, into bucketed storage. Each anchor block is then shuffled to those buckets, and its
triples are written before the next block starts. When there are many candidate blocks, a pilot search runs on a few of
them first. Its scores become lower bounds for the remaining blocks, which can then stop early and return only rows that
could still reach the top k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.llm.shared_lists import BandedTopKSearch, Vectors, cluster_anchors
from itemflow.llm.support.arrays import from_list_array, sizes_to_segment_ids
from itemflow.llm.support.frames import arrow_schema
from itemflow.plans.materialize import saved
from itemflow.sources.buckets import (
    BucketedScan,
    read_bucketed_folder,
    write_bucketed_folder,
)
from itemflow.sources.folders import new_scratch_path, join_path
from itemflow.sources.tables import read_parquet, write_table

# Target rows per block, reduced if the block would exceed this total number of vector components.
BLOCK_ANCHORS = 1 << 14
BLOCK_CANDIDATES = 1 << 17
BLOCK_COMPONENTS = 1 << 22
# With fewer candidate blocks, the extra job for a pilot search costs more than it saves.
MIN_BLOCKS_FOR_PILOT = 36
TRIPLE_FIELDS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

_LONG = np.iinfo(np.int64)
# A score range, along with the key, ID and score of the positive it belongs to.
_BAND = "struct<key: long, vec_id: long, score: long, low: long, high: long>"
_CANDIDATE_FIELDS = (
    f"anchor long, anchor_id long, band {_BAND}, key long, vec_id long, score long"
)


def _to_matrix(rows: pa.Table, dim: int) -> np.ndarray:
    values, lengths = from_list_array(rows["vector"].combine_chunks())
    matrix = np.zeros((len(rows), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def _block_id(blocks: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int")


def _explode_block_ids(blocks: range) -> Column:
    return F.explode(F.sequence(F.lit(blocks[0]), F.lit(blocks[-1])))


def _top_k_per_band(found: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` rows per anchor and band, with their ``rank``."""
    rank_window = Window.partitionBy("anchor", "asker").orderBy(
        F.desc("score"), F.asc_nulls_last("vec_id"), "key"
    )
    ranked = found.withColumn("asker", F.col("band.key")).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.where(F.col("rank") <= limit).drop("asker")


def _tighten_lower_bounds(anchors: DataFrame, kth_results: DataFrame) -> DataFrame:
    """Raise the lower bound of each band with k results to its k-th score, inclusive because a tie can still win."""
    lower_bounds = F.map_from_entries(
        F.collect_list(F.struct("band.key", "score"))
    ).alias("floors")
    lower_bounds = (
        kth_results.groupBy("anchor")
        .agg(lower_bounds)
        .withColumnRenamed("anchor", "key")
    )

    def tighten_band(band: Column) -> Column:
        return band.withField(
            "low", F.coalesce(F.try_element_at("floors", band["key"]), band["low"])
        )

    return (
        anchors.join(lower_bounds, "key", "left")
        .withColumn("bands", F.transform("bands", tighten_band))
        .drop("floors")
    )


@dataclass(frozen=True)
class _Blocks:
    """The valid input ``rows``, the maximum vector dimension, and the numbers of anchor and candidate blocks."""

    rows: DataFrame
    width: int
    anchor_blocks: int
    candidate_blocks: int
    candidates: BucketedScan

    @classmethod
    def of(cls, df: DataFrame) -> "_Blocks":
        num_rows, num_anchors, dim = df.agg(
            F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))
        ).first()
        spark, dim = df.sparkSession, dim or 1
        max_rows = max(BLOCK_COMPONENTS // dim, 1)
        num_anchor_blocks = math.ceil(
            max(num_anchors, 1) / min(BLOCK_ANCHORS, max_rows)
        )
        num_blocks = max(
            math.ceil(num_rows / min(BLOCK_CANDIDATES, max_rows)),
            spark.sparkContext.defaultParallelism,
        )
        bucketed = df.drop("is_anchor").withColumn("block", _block_id(num_blocks))
        path = new_scratch_path(spark, "candidates")
        write_bucketed_folder(bucketed, path, ["block"], at_least=num_blocks)
        candidates = read_bucketed_folder(
            spark, path, ", ".join(map(" ".join, bucketed.dtypes)), ["block"]
        )
        return cls(df, dim, num_anchor_blocks, num_blocks, candidates)

    def clustered_anchors(self) -> DataFrame:
        """Return the anchors with their ``anchor_block`` and their ``cluster`` within that block."""
        dim = self.width
        new_cols = {
            "anchor_block": _block_id(self.anchor_blocks),
            "cluster": F.lit(None).cast("long"),
        }
        anchors = self.rows.where("is_anchor").withColumns(new_cols)

        def assign_clusters(block: pa.Table) -> pa.Table:
            return block.drop("cluster").append_column(
                "cluster", [cluster_anchors(_to_matrix(block, dim))]
            )

        return saved(
            anchors.groupBy("anchor_block").applyInArrow(
                assign_clusters, anchors.schema
            ),
            "anchors",
        )

    def search(self, anchors: DataFrame, limit: int, same_label: bool) -> DataFrame:
        """Return the top rows for each of an anchor block's ``bands``, as ``_CANDIDATE_FIELDS`` plus ``rank``.

        After a pilot search over ``p`` blocks, each remaining block returns about ``limit / p`` rows per band. Setting
        ``p`` to the square root of the block count therefore minimizes the total number of rows.
        """
        blocks = range(self.candidate_blocks)
        if len(blocks) < MIN_BLOCKS_FOR_PILOT:
            return _top_k_per_band(
                self._best_by_block(anchors, blocks, limit, same_label), limit
            )
        anchors = saved(anchors, "asking-anchors")
        pilot_size = math.isqrt(len(blocks))
        pilot_results = saved(
            _top_k_per_band(
                self._best_by_block(anchors, blocks[:pilot_size], limit, same_label),
                limit,
            ),
            "pilot",
        )
        anchors = _tighten_lower_bounds(
            anchors, pilot_results.where(F.col("rank") == limit)
        )
        return _top_k_per_band(
            self._best_by_block(anchors, blocks[pilot_size:], limit, same_label).union(
                pilot_results.drop("rank")
            ),
            limit,
        )

    def _best_by_block(
        self, anchors: DataFrame, blocks: range, limit: int, same_label: bool
    ) -> DataFrame:
        dim = self.width
        schema = arrow_schema(_CANDIDATE_FIELDS)

        def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            if not (len(queries) and len(candidates)):
                return schema.empty_table()
            candidates = candidates.sort_by(
                [("vec_id", "ascending"), ("key", "ascending")]
            )
            labels = (
                pa.concat_arrays(queries["label"].chunks + candidates["label"].chunks)
                .dictionary_encode()
                .indices
            )
            inputs = zip(
                (queries, candidates), np.split(labels.to_numpy(), [len(queries)])
            )
            inputs = [
                Vectors(_to_matrix(rows, dim), rows["key"].to_numpy(), label_ids)
                for rows, label_ids in inputs
            ]
            band_lists = queries["bands"].combine_chunks()
            bands = band_lists.flatten()
            counts = band_lists.value_lengths().to_numpy()
            lower_bounds, upper_bounds = (
                bands.field(name).to_numpy() for name in ("low", "high")
            )
            search = BandedTopKSearch(
                *inputs, (counts, lower_bounds, upper_bounds), limit, same_label
            )
            band_indices, candidate_indices, scores = search.results(
                queries["cluster"].to_numpy()
            )
            anchor_keys = queries.select(["key", "vec_id"]).take(
                sizes_to_segment_ids(counts)[band_indices]
            )
            matches = candidates.select(["key", "vec_id"]).take(candidate_indices)
            return pa.table(
                [
                    *anchor_keys.columns,
                    bands.take(band_indices),
                    *matches.columns,
                    scores,
                ],
                schema=schema,
            )

        queries = anchors.withColumn("block", _explode_block_ids(blocks)).repartition(
            self.candidates.count, "block"
        )
        candidates = self.candidates.rows.where(
            F.col("block").between(blocks[0], blocks[-1])
        )
        return (
            queries.groupBy("block")
            .cogroup(candidates.groupBy("block"))
            .applyInArrow(search_block, _CANDIDATE_FIELDS)
        )


def _band_below(score: Column, least_percent: int, most_percent: int) -> list[Column]:
    """Return the inclusive integer bounds of the given percentage range of a score."""
    decimal_score = score.cast("decimal(20)")
    bounds = F.ceil(decimal_score * least_percent / 100), F.floor(
        decimal_score * most_percent / 100
    )
    return [
        bound.cast("long").alias(name) for bound, name in zip(bounds, ("low", "high"))
    ]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Build training triples from ``(vec_id, embedding, label)`` rows, for each row where ``is_anchor`` is true.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a row's score is its inner product with the anchor.
    Rows are ranked by descending score, then ascending ID. An anchor's positives are the top-ranked other rows with the
    same label. A positive's negatives are the top-ranked rows with a different label that score between
    ``least_percent`` and ``most_percent`` of its score: higher-scoring rows are probably mislabelled, and lower-scoring
    rows provide no training signal.

    Each triple contains ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. A positive that scores below zero has no negatives. Rows with a null
    label, a null vector or a null or non-finite component are excluded. Short or empty vectors are zero-padded.
    Duplicate rows are treated as distinct, and null IDs sort last in ties. Other columns are ignored. Vectors large
    enough that a score could overflow 64 bits are rejected.
    """
    if (
        min(positives, negatives, scale) < 1
        or not 0 <= least_percent <= most_percent <= 100
    ):
        raise ValueError(
            "counts and scale must be positive, and the shares ordered from 0 to 100 per cent"
        )
    # NaN sorts above infinity, so one comparison rules out both.
    is_valid = F.col("label").isNotNull() & F.forall(
        "embedding", lambda value: F.abs(value) < math.inf
    )
    quantized = embeddings.where(is_valid).select(
        F.monotonically_increasing_id().alias("key"),
        F.col("vec_id").cast("long"),
        "label",
        F.transform(
            "embedding", lambda value: F.floor(value.cast("double") * scale)
        ).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    blocks = _Blocks.of(saved(quantized, "whole-vectors"))
    all_anchors = blocks.clustered_anchors()
    path = new_scratch_path(quantized.sparkSession, "triples")
    unbounded_band = F.struct(
        "key", "vec_id", F.lit(0), F.lit(_LONG.min), F.lit(_LONG.max)
    ).cast(_BAND)
    band = F.struct(
        "key",
        "vec_id",
        "score",
        *_band_below(F.col("score"), least_percent, most_percent),
    )
    for block in range(blocks.anchor_blocks):
        anchors = all_anchors.where(F.col("anchor_block") == block)
        top_positives = blocks.search(
            anchors.withColumn("bands", F.array(unbounded_band)),
            positives,
            same_label=True,
        )
        bands = top_positives.where(
            (F.col("score") >= 0) & (band["low"] <= band["high"])
        )
        bands = bands.select(F.col("anchor").alias("key"), band.alias("band"))
        bands = bands.groupBy("key").agg(F.collect_list("band").alias("bands"))
        top_negatives = blocks.search(
            anchors.join(bands, "key"), negatives, same_label=False
        )
        triples = top_negatives.selectExpr(
            "anchor_id",
            "band.vec_id AS positive_id",
            "rank",
            "vec_id AS negative_id",
            "band.score AS positive_score",
            "score AS negative_score",
        )
        write_table(triples, join_path(path, f"block={block}"))
    return read_parquet(quantized.sparkSession, path, TRIPLE_FIELDS).drop("block")
