"""Exact counts of all frequent phrases in a corpus, using Rabin-Karp fingerprints.

Nearly all n-grams are rare, and materializing them as strings would shuffle many times the size of the corpus.
Instead, the corpus is stored in segments of a few megabytes and processed in three steps:

1. Fingerprint each segment's n-grams with polynomial prefix hashes. Each distinct n-gram is emitted once, as a short
   fingerprint with its count and a pointer to one occurrence. Even a phrase that makes up a third of the corpus
   produces only one record per segment.
2. Sum the counts by fingerprint and route the pointers of frequent fingerprints back to their segments. For a large
   corpus, records pass through intermediate hubs, which forward only as many per fingerprint as the threshold needs.
3. Extract only those candidate phrases and sum their counts by text, pre-aggregating within each task. Hash collisions
   can cause false positives before this step, but never false negatives. Phrases are shuffled in packed lists, and
   each is expanded to a row only once, after it is confirmed to be frequent.

Unigrams and bigrams are counted first. A longer phrase cannot be more frequent than any bigram it contains, so the
same steps then run for longer n-grams on only the runs of consecutive frequent bigrams ("stretches").
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.llm.language_id import UNDETERMINED
from itemflow.llm.support.arrays import (
    to_list_array,
    from_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from itemflow.llm.support.frames import arrow_schema
from itemflow.llm.support.memory import releasing_memory
from itemflow.llm.support.parcels import (
    PACKED_RECORD_FIELDS,
    ShuffleRouter,
    surplus,
    unpack_records,
)
from itemflow.llm.support.words import Words, text_blocks, text_bytes
from itemflow.plans.materialize import saved

# Phrases never span these bytes. They also delimit words, as do space and tab.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
EMPTY_PHRASE = ""
SEGMENT_BYTES = 4 << 20
FINGERPRINT_BITS = 32
# Maximum phrases per stored list, and the number of phrases at which a task flushes its partial counts.
PHRASES_PER_LIST, PHRASES_PER_TASK = 1024, 1 << 19

_IS_DELIMITER = bytes(byte in PHRASE_DELIMITERS for byte in range(256))
_IS_WORD_BYTE = bytes(byte not in PHRASE_DELIMITERS + b" \t" for byte in range(256))
_POINTER_DTYPE = np.dtype([("start", "<u4"), ("width", "u1"), ("count", "<u4")])
_OCCURRENCE_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("segment", "<i8"), ("pointer", _POINTER_DTYPE)]
)
# Sentinel fingerprint for a phrase that is already known to be frequent.
_KNOWN_FREQUENT = 0
_SEGMENT_FIELDS = "segment long, place int, lang string, text string"
# A packed list stores one phrase per line of its text column.
_LIST_FIELDS = "lot long, lang string, text string, counts array<long>"
# A row with null counts is not a packed list: it holds the pruned text for that position in the segment.
_CANDIDATE_FIELDS = f"segment long, place int, {_LIST_FIELDS}"
_PHRASE_COUNT_FIELDS = "lang string, phrase string, count long"


def _pack_phrase_counts(phrase_counts: pa.Table, group_ids: np.ndarray) -> pa.Table:
    """Pack ``_PHRASE_COUNT_FIELDS`` rows into one ``_LIST_FIELDS`` row per group (``lot``) and language."""
    lang_ids = (
        phrase_counts["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    order = np.lexsort((lang_ids, group_ids))
    runs = run_offsets(group_ids[order], lang_ids[order])
    phrases, counts = (
        to_list_array(phrase_counts[name].combine_chunks().take(order), runs)
        for name in ("phrase", "count")
    )
    first_rows = order[runs[:-1]]
    lines = pc.binary_join(phrases, "\n")
    return pa.table(
        {
            "lot": group_ids[first_rows],
            "lang": phrase_counts["lang"].take(first_rows),
            "text": lines,
            "counts": counts,
        }
    )


def _sum_phrase_counts(packed: pa.Table, *partial_counts: pa.Table) -> pa.Table:
    """Sum packed lists and partial counts by language and phrase, returning ``_PHRASE_COUNT_FIELDS`` rows."""
    counts, sizes = from_list_array(packed["counts"].combine_chunks())
    phrases = pc.list_flatten(pc.split_pattern(packed["text"], "\n"))
    unpacked = pa.table(
        {
            "lang": packed["lang"].take(sizes_to_segment_ids(sizes)),
            "phrase": phrases,
            "count": counts,
        }
    )
    grouped = pa.concat_tables([unpacked, *partial_counts]).group_by(
        ["lang", "phrase"], use_threads=False
    )
    return grouped.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


class _Segment:
    """A tokenized segment, with words indexed consecutively across rows in ``place`` order."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("place").combine_chunks().to_batches()[0]
        self.words = Words.of(self.rows["text"], _IS_WORD_BYTE, lower=True)
        self.row_of = sizes_to_segment_ids(self.words.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A combined hash of each word and its language."""
        return (
            self.words.hashes()
            + self.rows["lang_hash"].to_numpy().view(np.uint64)[self.row_of]
        )

    @cached_property
    def strings(self) -> pa.StringArray:
        """The words as strings."""
        return self.words.strings()

    @cached_property
    def _pieces(self) -> np.ndarray:
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(self.words.data.tobytes().translate(_IS_DELIMITER), bool)
        )
        return np.searchsorted(delimiter_offsets, self.words.starts) + self.row_of

    def starts(self, width: int) -> np.ndarray:
        """Return the start indices of n-grams of ``width`` words that cross no phrase delimiter or row boundary."""
        end_clause_ids = self._pieces[width - 1 :]
        return np.flatnonzero(self._pieces[: len(end_clause_ids)] == end_clause_ids)

    def sightings(
        self, widths: Sequence[int], buckets: int, fingerprint_bits: int
    ) -> tuple[np.ndarray, ...]:
        """Return a record and bucket per distinct n-gram. Equal fingerprints are merged only if their words match."""
        lang_ids = (
            self.rows["lang"].dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        token_ids = (
            lang_ids[self.row_of] << 32
            | self.strings.dictionary_encode().indices.to_numpy()
        )
        parts = []
        for width in widths:
            starts = self.starts(width)
            fingerprints = window_hashes(self.hashes, starts, width)
            order = np.argsort(fingerprints)
            starts = starts[order]
            runs = run_offsets(*(token_ids[starts + offset] for offset in range(width)))
            records = np.empty(len(runs) - 1, _OCCURRENCE_DTYPE)
            fingerprints = fingerprints[order[runs[:-1]]]
            records["fingerprint"] = fingerprints >> (64 - fingerprint_bits)
            records["segment"] = self.rows["segment"][0].as_py()
            pointers = records["pointer"]
            pointers["start"], pointers["width"], pointers["count"] = (
                starts[runs[:-1]],
                width,
                np.diff(runs),
            )
            parts.append((records, fingerprints % buckets))
        return tuple(map(np.concatenate, zip(*parts)))

    def word_totals(self) -> pa.Table:
        """Return the total word count per language, reported as the count of the empty phrase."""
        sums = pa.table({"lang": self.rows["lang"], "n": self.words.counts}).group_by(
            "lang", use_threads=False
        )
        sums = sums.aggregate([("n", "sum")])
        return pa.table(
            {
                "lang": sums["lang"],
                "phrase": [EMPTY_PHRASE] * len(sums),
                "count": sums["n_sum"],
            }
        )

    def spell(self, starts: np.ndarray, widths: np.ndarray) -> pa.StringArray:
        """Return the phrases with the given start indices and widths as space-separated strings."""
        return pc.binary_join(
            to_list_array(
                self.strings.take(concat_ranges(starts, widths)),
                sizes_to_offsets(widths),
            ),
            " ",
        )

    def stretches(self, bigram_starts: np.ndarray) -> pa.StringArray:
        """Return each row's runs of three or more words that contain only the given bigrams, one run per line."""
        starts = self.starts(2)
        bigrams = window_hashes(self.hashes, starts, 2)
        is_frequent = pc.is_in(
            pa.array(bigrams), pa.array(bigrams[np.searchsorted(starts, bigram_starts)])
        )
        starts = starts[is_frequent.to_numpy(zero_copy_only=False)]
        runs = run_offsets(starts - np.arange(len(starts)))
        long_runs = np.flatnonzero(np.diff(runs) > 1)
        run_starts = starts[runs[long_runs]]
        lines = self.spell(run_starts, np.diff(runs)[long_runs] + 1)
        return pc.binary_join(
            to_list_array(lines, np.searchsorted(run_starts, self.words.offsets)), "\n"
        )


def _materialize_segments(docs: DataFrame) -> DataFrame:
    """Split the corpus into segments and materialize them so that pointers stay valid across task retries."""
    schema = arrow_schema(_SEGMENT_FIELDS)

    def assign_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 32)
        for rows in (
            batch[block]
            for batch in batches
            for block in text_blocks(batch["text"], SEGMENT_BYTES)
        ):
            key_columns = [np.full(len(rows), next(segment_ids)), np.arange(len(rows))]
            yield pa.record_batch([*key_columns, *rows.columns], schema=schema)

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang")
    return saved(
        docs.select(lang, "text").mapInArrow(
            releasing_memory(assign_segments), _SEGMENT_FIELDS
        ),
        "segments",
    )


def _estimate_num_buckets(df: DataFrame) -> int:
    total_bytes = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        total_bytes // SEGMENT_BYTES,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _count_candidate_phrases(
    segments: DataFrame, widths: Sequence[int], min_count: int, keep_stretches: bool
) -> DataFrame:
    """Count the n-grams of the given widths that have frequent fingerprints, per segment, as ``_CANDIDATE_FIELDS``."""
    schema = arrow_schema(_CANDIDATE_FIELDS)
    fingerprint_bits = FINGERPRINT_BITS
    buckets = _estimate_num_buckets(segments)
    occurrence_router = ShuffleRouter(_OCCURRENCE_DTYPE, buckets)
    pointer_router = ShuffleRouter(_POINTER_DTYPE, buckets)

    def emit_occurrences(rows: pa.Table) -> pa.Table:
        return pa.table(
            occurrence_router.pack(
                *_Segment(rows).sightings(widths, buckets, fingerprint_bits)
            )
        )

    def mark_frequent(occurrences: np.ndarray, bucket_ids: np.ndarray) -> np.ndarray:
        known_frequent = surplus(min_count, occurrences["fingerprint"], bucket_ids)
        occurrences["fingerprint"][known_frequent] = _KNOWN_FREQUENT
        return known_frequent

    def select_frequent_pointers(packed: pa.Table) -> pa.Table:
        occurrences = unpack_records(packed, _OCCURRENCE_DTYPE)
        fingerprint_ids = (
            pa.array(occurrences["fingerprint"]).dictionary_encode().indices.to_numpy()
        )
        totals = np.bincount(fingerprint_ids, occurrences["pointer"]["count"])[
            fingerprint_ids
        ]
        frequent = occurrences[
            (totals >= min_count) | (occurrences["fingerprint"] == _KNOWN_FREQUENT)
        ]
        return pa.table(pointer_router.pack(frequent["pointer"], frequent["segment"]))

    def extract_phrases(rows: pa.Table, packed: pa.Table) -> pa.Table:
        segment = _Segment(rows)
        pointers = unpack_records(packed, _POINTER_DTYPE)
        starts, sizes, counts = (
            pointers[name].astype(np.int64) for name in _POINTER_DTYPE.names
        )
        langs = segment.rows["lang"].take(segment.row_of[starts])
        phrase_counts = pa.table(
            {"lang": langs, "phrase": segment.spell(starts, sizes), "count": counts}
        )
        if 1 in widths:
            phrase_counts = pa.concat_tables([phrase_counts, segment.word_totals()])
        parts = [
            schema.empty_table(),
            _pack_phrase_counts(
                phrase_counts, np.arange(len(phrase_counts)) // PHRASES_PER_LIST
            ),
        ]
        if keep_stretches:
            row_metadata = pa.table(segment.rows).select(["segment", "place", "lang"])
            parts.append(
                row_metadata.append_column(
                    "text", segment.stretches(starts[sizes == 2])
                )
            )
        return pa.concat_tables(parts, promote_options="default")

    segment_rows = segments.select(
        "segment", "place", "lang", "text", F.xxhash64("lang").alias("lang_hash")
    )
    occurrences = occurrence_router.deliver(
        segment_rows.groupBy("segment").applyInArrow(
            emit_occurrences, PACKED_RECORD_FIELDS
        ),
        mark_frequent,
    )
    pointers = pointer_router.deliver(
        occurrences.groupBy("bucket").applyInArrow(
            select_frequent_pointers, PACKED_RECORD_FIELDS
        )
    )
    cogrouped = segment_rows.groupBy("segment").cogroup(
        pointers.toDF("segment", "records").groupBy("segment")
    )
    return saved(
        cogrouped.applyInArrow(extract_phrases, _CANDIDATE_FIELDS), "sifted-phrases"
    )


def _verify_frequent_phrases(candidates: DataFrame, min_count: int) -> DataFrame:
    """Sum candidate counts by exact text and keep the phrases that reach ``min_count``."""
    buckets = _estimate_num_buckets(candidates)

    def hash_partition(phrase_counts: pa.Table) -> list[pa.RecordBatch]:
        data, offsets = text_bytes(phrase_counts["phrase"].combine_chunks())
        bucket_ids = (
            window_hashes(np.append(data, np.uint8(0)), offsets[:-1], np.diff(offsets))
            % buckets
        )
        return _pack_phrase_counts(
            phrase_counts, bucket_ids.astype(np.int64)
        ).to_batches()

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for rows in (
            batch[block]
            for batch in batches
            for block in text_blocks(batch["text"], SEGMENT_BYTES)
        ):
            partial_counts = [_sum_phrase_counts(pa.table(rows), *partial_counts)]
            if len(partial_counts[0]) >= PHRASES_PER_TASK:
                yield from hash_partition(partial_counts.pop())
        for phrase_counts in partial_counts:
            yield from hash_partition(phrase_counts)

    def filter_frequent(rows: pa.Table) -> pa.Table:
        phrase_counts = _sum_phrase_counts(rows)
        return phrase_counts.take(
            np.flatnonzero(phrase_counts["count"].to_numpy() >= min_count)
        )

    bucketed = candidates.select("lang", "text", "counts").mapInArrow(
        releasing_memory(pre_aggregate), _LIST_FIELDS
    )
    return bucketed.groupBy("lot").applyInArrow(filter_frequent, _PHRASE_COUNT_FIELDS)


def count_frequent_phrases(
    docs: DataFrame, min_count: int = 100, max_words: int = 5
) -> DataFrame:
    """Return the ``count`` of each ``phrase`` of 1 to ``max_words`` words seen ``min_count``+ times in a ``lang``.

    ASCII letters are lowercased. Each ``text`` is split into clauses at ``.,;:!?`` and line breaks, then into words at
    spaces and tabs. Phrases never span clauses, and overlapping occurrences are all counted. The result also includes
    the empty phrase, which is counted once per word.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are counted separately. A text that
    exceeds the segment size gets its own segment. IDs and other columns are ignored.
    """
    if min_count < 1 or not 2 <= max_words <= 255:
        raise ValueError("min_count must be positive, and max_words from 2 to 255")
    candidates = _count_candidate_phrases(
        _materialize_segments(docs), (1, 2), min_count, keep_stretches=max_words > 2
    )
    if max_words > 2:
        bigram_runs = candidates.where("counts IS NULL AND text != ''")
        candidates = candidates.union(
            _count_candidate_phrases(
                bigram_runs, range(3, max_words + 1), min_count, keep_stretches=False
            )
        )
    return saved(
        _verify_frequent_phrases(candidates.dropna(subset="counts"), min_count),
        "phrase-counts",
    )
