"""Substring deduplication: remove passages that occur more than once in a corpus, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences produce every residue. Wherever
two copies of a passage start, both therefore reach a covered position at the same word offset, which is less than
one period. Hashing only the short windows at covered positions (the anchors) thus misses no long match.
Each duplicate anchor is then extended: all full windows around it are hashed and counted in the same way.
Text with no duplicate anchors needs a quarter of the shuffle volume of hashing every window.

Duplicates are counted rather than compared pairwise, so even a passage in a third of all documents causes no blowup.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.support.arrays import (
    MULTIPLIERS,
    to_list_array,
    span_coverage_mask,
    from_list_array,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    window_hashes,
)
from itemflow.llm.support.frames import Columns, row_key, make_text_udf
from itemflow.llm.support.memory import releasing_memory
from itemflow.llm.support.parcels import (
    PACKED_RECORD_FIELDS,
    ShuffleRouter,
    unpack_records,
)
from itemflow.llm.support.words import Words, texts_from_bytes, text_blocks

# Perfect difference sets keyed by period (Singer, 1938); these are the minimum-size covers for their periods.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Bytes of text a task hashes at a time; also the target amount of input text per shuffle bucket.
BLOCK_BYTES = 4 << 20
MAX_REMEMBERED_REPEATS = 1 << 20

_LOCATION_DTYPE = np.dtype([("row", "<i8"), ("position", "<i4")])
_WINDOW_DTYPE = np.dtype([("fingerprint", "<u8"), ("place", _LOCATION_DTYPE)])
# Sentinel fingerprint: the task that emitted this window already knows it is a duplicate.
_KNOWN_REPEAT = 0
_RESULT_FIELDS = "text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"


def cover_period(window: int) -> int:
    """Return the largest period whose anchors span at least 2/5 of a window, to keep chance matches rare."""
    return max(
        period
        for period in DIFFERENCE_COVERS
        if 5 * (window - period + 1) >= 2 * window
    )


class _RepeatTracker:
    """Track fingerprints a task has emitted twice. Two copies prove a duplicate, so the task need not emit more."""

    def __init__(self):
        self._settled = np.zeros(0, np.uint64)

    def surplus(self, fingerprints: np.ndarray) -> np.ndarray:
        """Record new duplicates and return the indices of fingerprints that have already occurred twice."""
        order = np.argsort(fingerprints)
        sorted_hashes = fingerprints[order]
        is_redundant = span_coverage_mask(
            *(
                np.searchsorted(sorted_hashes, self._settled, side)
                for side in ("left", "right")
            ),
            len(order)
        )
        is_redundant[2:] |= sorted_hashes[2:] == sorted_hashes[:-2]
        new_duplicates = sorted_hashes[1:][
            (sorted_hashes[1:] == sorted_hashes[:-1]) & ~is_redundant[1:]
        ]
        self._settled = np.sort(
            np.append(self._settled, new_duplicates)[-MAX_REMEMBERED_REPEATS:]
        )
        return order[is_redundant]


def _bucket_windows(
    words: Words,
    row_keys: np.ndarray,
    starts: np.ndarray,
    width: int,
    buckets: int,
    tracker: _RepeatTracker,
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket windows by one hash and fingerprint them with another. Known duplicates bypass the comparison.

    The false positive probability therefore depends on bucket size rather than corpus size: about 1 in 10^13.
    """
    hashes = words.hashes()
    text_ids = sizes_to_segment_ids(words.counts)[starts]
    fingerprints = window_hashes(hashes, starts, width)
    bucket_ids = window_hashes(hashes, starts, width, MULTIPLIERS[0]) % buckets
    redundant = tracker.surplus(fingerprints)
    fingerprints[redundant], bucket_ids[redundant] = (
        _KNOWN_REPEAT,
        mix64(row_keys.view(np.uint64))[text_ids[redundant]] % buckets,
    )
    windows = np.empty(len(starts), _WINDOW_DTYPE)
    windows["fingerprint"] = fingerprints
    windows["place"]["row"], windows["place"]["position"] = (
        row_keys[text_ids],
        starts - words.offsets[text_ids],
    )
    return windows, bucket_ids


def _keep_first_two_copies(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two rows per key. Rows with the same key get the same result, so further copies are redundant."""
    row_keys = batch["row"].to_numpy()
    order = np.argsort(row_keys)
    redundant = order[2:][row_keys[order[2:]] == row_keys[order[:-2]]]
    return (
        batch.take(np.delete(np.arange(len(row_keys)), redundant))
        if len(redundant)
        else batch
    )


def _find_repeated_windows(
    docs: DataFrame,
    select_starts: Callable[[Words, pa.RecordBatch], np.ndarray],
    width: int,
    buckets: int,
) -> DataFrame:
    """Return ``(row, positions)`` for the duplicates among the windows chosen by ``select_starts``."""
    window_router = ShuffleRouter(_WINDOW_DTYPE, buckets)
    location_router = ShuffleRouter(_LOCATION_DTYPE, buckets)

    @releasing_memory
    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tracker = _RepeatTracker()
        for batch in map(_keep_first_two_copies, batches):
            texts = batch["doc"].field("text")
            for block in text_blocks(texts, BLOCK_BYTES):
                words, rows = Words.of(texts[block]), batch[block]
                windows = _bucket_windows(
                    words,
                    rows["row"].to_numpy(),
                    select_starts(words, rows),
                    width,
                    buckets,
                    tracker,
                )
                yield window_router.pack(*windows)

    def emit_duplicate_locations(packed_records: pa.Table) -> pa.Table:
        windows = unpack_records(packed_records, _WINDOW_DTYPE)
        _, inverse, counts = np.unique(
            windows["fingerprint"], return_inverse=True, return_counts=True
        )
        locations = windows["place"][
            (counts[inverse] > 1) | (windows["fingerprint"] == _KNOWN_REPEAT)
        ]
        return pa.table(
            location_router.pack(
                locations, mix64(locations["row"].view(np.uint64)) % buckets
            )
        )

    def group_positions_by_row(packed_records: pa.Table) -> pa.Table:
        locations = unpack_records(packed_records, _LOCATION_DTYPE)
        locations = locations.take(
            np.lexsort((locations["position"], locations["row"]))
        )
        locations = locations.take(
            run_offsets(locations["row"], locations["position"])[:-1]
        )
        offsets = run_offsets(locations["row"])
        return pa.table(
            {
                "row": locations["row"][offsets[:-1]],
                "positions": to_list_array(locations["position"].copy(), offsets),
            }
        )

    shuffled_windows = window_router.deliver(
        docs.mapInArrow(emit_windows, PACKED_RECORD_FIELDS)
    )
    duplicates = location_router.deliver(
        shuffled_windows.groupBy("bucket").applyInArrow(
            emit_duplicate_locations, PACKED_RECORD_FIELDS
        )
    )
    return duplicates.groupBy("bucket").applyInArrow(
        group_positions_by_row, "row long, positions array<int>"
    )


def _remove_spans(texts: pa.Array, positions: pa.Array, window: int) -> Columns:
    words = Words.of(texts)
    starts, sizes = from_list_array(positions)
    starts = starts + np.repeat(words.offsets[:-1], sizes)
    is_removed = span_coverage_mask(starts, starts + window, len(words.starts))
    text_ids = sizes_to_segment_ids(words.counts)
    runs = run_offsets(is_removed, text_ids)
    span_starts = runs[:-1][is_removed[runs[:-1]]]
    span_ends = runs[1:][is_removed[runs[:-1]]]
    text_ids = text_ids[span_starts]
    # Remove each span with its trailing whitespace, or its leading whitespace if the span ends the text.
    at_text_start = span_starts == words.offsets[text_ids]
    at_text_end = span_ends == words.offsets[text_ids + 1]
    prev_word_ends = np.where(
        at_text_start, words.byte_offsets[text_ids], words.ends[span_starts - 1]
    )
    byte_starts = np.where(at_text_end, prev_word_ends, words.starts[span_starts])
    byte_ends = np.where(
        at_text_end,
        words.byte_offsets[text_ids + 1],
        words.starts.take(span_ends, mode="clip"),
    )
    span_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    deduped_texts = texts_from_bytes(
        words.data[~span_coverage_mask(byte_starts, byte_ends, len(words.data))],
        words.byte_offsets - sizes_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    spans = pa.StructArray.from_arrays(
        [span_starts - words.offsets[text_ids], span_ends - words.offsets[text_ids]],
        ["start", "end"],
    )
    return {
        "text": pc.if_else(texts.is_valid(), deduped_texts, None),
        "n_words": words.counts,
        "n_removed": segment_sums(span_ends - span_starts, span_offsets),
        "removed_spans": to_list_array(spans, span_offsets),
    }


def _with_dedup_results(docs: DataFrame, window: int) -> DataFrame:
    """Return each input row as a ``doc`` struct, with its deduplication result in a ``cut`` struct of ``_RESULT_FIELDS``."""
    if window < 1:
        raise ValueError("a window has at least one word")
    period = cover_period(window)
    anchor_width = window - period + 1

    def select_anchor_starts(words: Words, _: pa.RecordBatch) -> np.ndarray:
        start_counts = np.where(
            words.counts >= window, words.counts - anchor_width + 1, 0
        )
        return concat_ranges(words.offsets[:-1], start_counts)[
            np.isin(concat_ranges(0, start_counts) % period, DIFFERENCE_COVERS[period])
        ]

    def select_candidate_starts(words: Words, block: pa.RecordBatch) -> np.ndarray:
        positions, sizes = from_list_array(block["positions"])
        text_ids = sizes_to_segment_ids(sizes)
        first = words.offsets[text_ids] + np.maximum(positions - period + 1, 0)
        last = words.offsets[text_ids] + np.minimum(
            positions, words.counts[text_ids] - window
        )
        return np.flatnonzero(span_coverage_mask(first, last + 1, len(words.starts)))

    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        math.ceil(total_bytes / BLOCK_BYTES),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Both joins reuse one shuffle of these rows. The hint stops Spark from broadcasting positions on a low size estimate.
    keyed = docs.select(
        row_key(docs, "doc_id", "text").alias("row"), F.struct("*").alias("doc")
    ).hint("merge")
    candidates = keyed.join(
        _find_repeated_windows(keyed, select_anchor_starts, anchor_width, buckets),
        "row",
    )
    duplicates = _find_repeated_windows(
        candidates, select_candidate_starts, window, buckets
    )
    remove_spans_udf = make_text_udf(
        lambda texts, positions: _remove_spans(texts, positions, window), _RESULT_FIELDS
    )
    return keyed.join(duplicates, "row", "left").select(
        "doc", remove_spans_udf("doc.text", "positions").alias("cut")
    )


def find_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs at another position in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    those within one document or across duplicate rows. Windows are matched against the input, not the remaining text.

    Return one row per input row with ``doc_id``, the remaining ``text`` (whitespace preserved), ``n_words``,
    ``n_removed`` and ``removed_spans`` (half-open ranges of word indices). Texts that are null, empty or shorter than
    ``window`` words are unchanged. IDs may be null or duplicated, and other columns are ignored.
    """
    return _with_dedup_results(docs.select("doc_id", "text"), window).select(
        "doc.doc_id", "cut.*"
    )


def drop_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Deduplicate ``text`` as in :func:`find_repeated_passages`, dropping rows that have all their words removed."""
    retained = _with_dedup_results(docs, window).where(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    return retained.select(
        F.col("doc").withField("text", F.col("cut.text")).alias("doc")
    ).select("doc.*")
