"""Long-context predictor: predict the continuation that repeatedly followed the same bytes in the corpus.

Nearly every long context is unique, so a table of them is as large as the corpus and, unlike the counters, cannot be
broadcast. Contexts are stored only at content-defined anchors: positions selected by the preceding bytes, so every
copy of a passage has the same anchors. An anchor's continuation (the ``sequel`` column) is the bytes up to the next
anchor. Repeated continuations are stored in a table and joined to each text on its anchors' context hashes. Passages
repeated in the corpus then compress well wherever they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.bit_mixer import MAX_ORDER, ByteStream
from itemflow.llm.match_predictor import CONTEXT_BYTES, merge_predictions
from itemflow.llm.support.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    slices_by_size,
    concat_ranges,
)
from itemflow.llm.support.frames import Columns, map_text_blocks
from itemflow.llm.support.masks import is_set, build_hash_bitmask
from itemflow.llm.support.words import text_bytes
from itemflow.plans.materialize import saved

ANCHOR_CONTEXT_BYTES = 24
CONTEXT_ANCHOR_SPACING = 128
MAX_CONTINUATION_BYTES = 1024
# Keeping continuations that occur only once would just memorize the training texts.
MIN_OCCURRENCES = 2

_BYTES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class ContextAnchors:
    """A stream's anchors in order, as parallel arrays of position, text index, context hash and continuation size."""

    places: np.ndarray
    texts: np.ndarray
    contexts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, stream: ByteStream) -> ContextAnchors:
        """Select anchors based only on the preceding bytes, keeping the first of any closely spaced candidates."""
        view = stream.view[MAX_ORDER:]
        chunks = (
            view[start : start + _BYTES_PER_BATCH]
            for start in range(0, len(view), _BYTES_PER_BATCH)
        )
        positions = 8 + np.flatnonzero(
            np.concatenate(
                [
                    chunk * GOLDEN_RATIO_64 < 2**64 // CONTEXT_ANCHOR_SPACING
                    for chunk in chunks
                ]
            )
        )
        positions = positions[np.diff(positions, prepend=0) > ANCHOR_CONTEXT_BYTES - 8]
        text_indices = np.searchsorted(stream.starts, positions, "right") - 1
        ends = (stream.starts + stream.lengths)[text_indices]
        in_bounds = (
            positions >= stream.starts[text_indices] + ANCHOR_CONTEXT_BYTES
        ) & (positions < ends)
        positions = positions[in_bounds]
        text_indices = text_indices[in_bounds]
        ends = ends[in_bounds]
        context_hashes = np.zeros(len(positions), np.uint64)
        for distance in range(ANCHOR_CONTEXT_BYTES, 0, -8):
            context_hashes = mix64(context_hashes + view[positions - distance])
        sizes = np.minimum(np.diff(positions, append=len(view)), ends - positions)
        return cls(
            positions,
            text_indices,
            context_hashes.view(np.int64),
            np.minimum(sizes, MAX_CONTINUATION_BYTES),
        )

    def sequels(self, stream: ByteStream) -> pa.BinaryArray:
        """Return the continuation bytes for each anchor."""
        offsets = np.append(
            np.column_stack([self.places, self.places + self.sizes]), len(stream.data)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(stream.data)]
        continuations_and_gaps = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        )
        return continuations_and_gaps.take(2 * np.arange(len(self.places)))


def find_repeated_continuations(
    docs: DataFrame, context_counts: DataFrame
) -> DataFrame:
    """Return the most frequent repeated continuation of each ``context`` as ``sequel``; ties go to the greatest value.

    ``context_counts`` holds each context's ``count`` in the texts, used to filter out unique ones before the shuffle.
    """
    mask = build_hash_bitmask(
        context_counts.where(F.col("count") >= MIN_OCCURRENCES), "context"
    )
    broadcast_mask = docs.sparkSession.sparkContext.broadcast(mask)

    def extract_continuations(batch: pa.RecordBatch) -> Columns:
        stream = ByteStream.of(batch["text"])
        anchors = ContextAnchors.of(stream)
        in_mask = is_set(broadcast_mask.value, anchors.contexts)
        return {
            "context": anchors.contexts[in_mask],
            "sequel": anchors.sequels(stream).filter(in_mask),
        }

    continuations = map_text_blocks(
        docs.select("text"), extract_continuations, "context long, sequel binary"
    )
    continuations = (
        continuations.groupBy("context", "sequel")
        .count()
        .where(F.col("count") >= MIN_OCCURRENCES)
    )
    return saved(
        continuations.groupBy("context").agg(
            F.max(F.struct("count", "sequel"))["sequel"].alias("sequel")
        ),
        "sequels",
    )


def with_recollections(
    docs: DataFrame, continuations: DataFrame, output_col: str = "recalled"
) -> DataFrame:
    """Add or replace ``output_col`` with the ``continuations`` rows matching the anchors in ``text``, or null if none.

    The column holds at most one continuation per anchor, even for duplicate texts. All other columns are unchanged.
    """
    broadcast_mask = docs.sparkSession.sparkContext.broadcast(
        build_hash_bitmask(continuations, "context")
    )

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        anchors = ContextAnchors.of(ByteStream.of(batch["text"]))
        in_mask = is_set(broadcast_mask.value, anchors.contexts)
        return {
            "content": batch["content"].take(anchors.texts[in_mask]),
            "context": anchors.contexts[in_mask],
        }

    # Hash collisions are harmless: colliding texts just get extra continuations that their anchors never look up.
    text_hash = F.xxhash64("text").alias("content")
    anchors = map_text_blocks(
        docs.select(text_hash, "text"), extract_anchors, "content long, context long"
    )
    matches = anchors.join(continuations.hint("merge"), "context").groupBy("content")
    # Materialize first: duplicate texts skew the join, and AQE only handles skew when both sides are plain shuffles.
    matches = saved(
        matches.agg(F.collect_set(F.struct("context", "sequel")).alias("found")),
        "recollections",
    )
    joined = docs.select(text_hash, F.struct("*").alias("row")).join(
        matches.hint("merge"), "content", "left"
    )
    return joined.select(
        F.col("row").withField(output_col, F.col("found")).alias("row")
    ).select("row.*")


def apply_continuations(
    states: np.ndarray, stream: ByteStream, continuations: pa.StructArray
) -> None:
    """Merge each continuation into the match predictor's ``states`` as predictions, up to its first mismatched byte."""
    anchors = ContextAnchors.of(stream)
    match_indices = (
        pc.index_in(pa.array(anchors.contexts), continuations.field("context"))
        .fill_null(-1)
        .to_numpy()
    )
    matched_anchors, (predictions, offsets) = np.flatnonzero(
        match_indices >= 0
    ), text_bytes(continuations.field("sequel"))
    all_sizes = np.minimum(
        np.diff(offsets)[match_indices[matched_anchors]], anchors.sizes[matched_anchors]
    )
    for chunk in slices_by_size(all_sizes, _BYTES_PER_BATCH):
        anchor_indices = matched_anchors[chunk]
        sizes = all_sizes[chunk]
        positions = concat_ranges(anchors.places[anchor_indices], sizes)
        differences = (
            stream.data[positions]
            ^ predictions[concat_ranges(offsets[match_indices[anchor_indices]], sizes)]
        )
        prior_mismatches = sizes_to_offsets(differences > 0)[:-1]
        prefix_matches = prior_mismatches == np.repeat(
            prior_mismatches[sizes_to_offsets(sizes)[:-1]], sizes
        )
        # Each extra byte of the longer context counts as one correct prediction.
        match_lengths = concat_ranges(ANCHOR_CONTEXT_BYTES - CONTEXT_BYTES, sizes)
        merge_predictions(
            states,
            positions[prefix_matches],
            match_lengths[prefix_matches],
            differences[prefix_matches],
        )
