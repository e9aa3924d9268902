"""A positional inverted index of a corpus, stored as Parquet, with phrase and proximity search.

The corpus is indexed in segments of a few megabytes, each with its own posting list per term. The segment size bounds
every posting list, so frequent terms do not become hot keys, and indexing needs no shuffle. Each file is sorted by term
and has small pages, so predicate pushdown skips most of it when scanning for a few terms.

A search first reads only term frequencies to identify each phrase's rarest term and the segments that contain it. It
then reads posting lists from those segments only, and each segment evaluates only the phrases whose rarest term it
contains. Matching starts from the shortest posting list, shifts its positions by the term's offset in the phrase, and
intersects them with the other lists in ascending order of frequency.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm.support.arrays import (
    to_list_array,
    from_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    slices_by_size,
    concat_ranges,
    run_offsets,
)
from itemflow.llm.support.frames import arrow_schema, broadcast_if_small, row_key
from itemflow.llm.support.memory import releasing_memory
from itemflow.llm.support.words import ALPHANUMERIC, Words, text_blocks
from itemflow.plans.materialize import saved
from itemflow.plans.pruning import (
    MAX_PUSHED_KEYS,
    build_pushdown_filter,
    build_key_pushdown_filter,
)
from itemflow.sources.folders import new_scratch_path
from itemflow.sources.tables import read_parquet

SEGMENT_BYTES = 4 << 20
# Phrases are searched in blocks of about this size; only one block at a time is collected and broadcast.
PHRASE_BLOCK_BYTES = 32 << 20
CANDIDATES_PER_BATCH = 1 << 20
LISTS_PER_PAGE = 1024

# Sentinel term whose row stores the start position of each document in the segment. Only this row has ``documents``.
DIRECTORY_TERM = ""
INDEX_FIELDS = (
    "segment long, term string, frequency int, positions array<int>, "
    "documents array<struct<row: long, doc_id: long, n_words: long>>"
)
MATCH_FIELDS = "segment long, document int, doc_id long, phrase string, starts array<int>, ends array<int>"

_POSITION_BITS = 32


def extract_terms(text: Column) -> Column:
    """Tokenize a text column using the same rules as the index."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


def _index_segment(
    docs: pa.RecordBatch, segment_id: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    words = Words.of(docs["text"], ALPHANUMERIC, lower=True)
    terms, term_ids = words.vocabulary()
    postings = np.sort(
        term_ids.astype(np.int64) << _POSITION_BITS | np.arange(len(term_ids))
    ).astype(np.int32)
    frequencies = np.bincount(term_ids)
    posting_lists = to_list_array(postings, sizes_to_offsets(frequencies))
    null_docs = pa.nulls(len(terms), schema.field("documents").type)
    yield pa.record_batch(
        [np.full(len(terms), segment_id), terms, frequencies, posting_lists, null_docs],
        schema=schema,
    )
    documents = pa.StructArray.from_arrays(
        [docs["row"], docs["doc_id"], words.counts], ["row", "doc_id", "n_words"]
    )
    directory = [
        to_list_array(column, np.array([0, len(docs)]))
        for column in (words.offsets[:-1], documents)
    ]
    yield pa.record_batch(
        [[segment_id], [DIRECTORY_TERM], [len(docs)], *directory], schema=schema
    )


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Index the ``text`` column, write the index to a new directory (a scratch path by default) and return it.

    Each row is a separate document, even if its ``doc_id`` is null or duplicated. A null text has no terms.
    """
    schema = arrow_schema(INDEX_FIELDS)

    @releasing_memory
    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for block in text_blocks(batch["text"], SEGMENT_BYTES):
                yield from _index_segment(batch[block], next(segment_ids), schema)

    path = path or new_scratch_path(docs.sparkSession, "index")
    rows = docs.select(
        row_key(docs, "doc_id", "text").alias("row"),
        F.col("doc_id").cast("long"),
        "text",
    )
    # Positions rarely repeat within a page, so dictionary encoding would only add overhead.
    options = {
        "parquet.enable.dictionary": "false",
        "parquet.page.row.count.limit": LISTS_PER_PAGE,
    }
    writer = (
        rows.mapInArrow(index_segments, INDEX_FIELDS)
        .sortWithinPartitions("term")
        .write.options(**options)
    )
    writer.parquet(path, mode="errorifexists", compression="zstd")
    return open_index(docs.sparkSession, path)


def open_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by :func:`build_index`."""
    return read_parquet(spark, path, INDEX_FIELDS)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's ``segment``, index within it (``document``), ``row`` key, ``doc_id`` and ``n_words``."""
    entries = index.where(F.col("term") == DIRECTORY_TERM)
    entries = entries.select(
        "segment", F.posexplode("documents").alias("document", "entry")
    )
    return entries.select("segment", "document", "entry.*")


@dataclass(frozen=True)
class _Phrases:
    """Tokenized phrases. Phrase ``p`` has text ``texts[p]`` and term IDs ``numbers[offsets[p]:offsets[p + 1]]``."""

    texts: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> _Phrases:
        """Return the phrases at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        term_ids = self.numbers[concat_ranges(self.offsets[indices], lengths)]
        return _Phrases(self.texts.take(indices), term_ids, sizes_to_offsets(lengths))

    def rarest_terms(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the ID of each phrase's least frequent term."""
        order = np.lexsort(
            (frequencies[self.numbers], sizes_to_segment_ids(np.diff(self.offsets)))
        )
        return self.numbers[order[self.offsets[:-1]]]


class _Segment:
    """A segment's posting lists, packed into one sorted array of (term, position) keys, and its candidate phrases.

    ``rarest_ids`` holds each phrase's rarest term ID, and ``phrases`` must be sorted by it. Terms are remapped to
    segment-local IDs, with the last ID reserved for missing terms, so memory use does not grow with the other phrases.
    """

    def __init__(self, rows: pa.Table, phrases: _Phrases, rarest_ids: np.ndarray):
        rows = rows.sort_by("number").combine_chunks().to_batches()[0]
        directory, postings = rows[:1], rows[1:]
        self.firsts = from_list_array(directory["positions"])[0]
        self.doc_ids = directory["documents"].flatten().field("doc_id")
        positions, sizes = from_list_array(postings["positions"])
        self.frequencies = np.append(sizes, 0)
        self.postings = np.append(
            sizes_to_segment_ids(sizes) << _POSITION_BITS | positions,
            np.iinfo(np.int64).max,
        )
        start, stop = (
            np.searchsorted(rarest_ids, postings["number"].to_numpy(), side)
            for side in ("left", "right")
        )
        candidates = phrases.take(concat_ranges(start, stop - start))
        local_term_ids = pc.index_in(candidates.numbers, postings["number"]).fill_null(
            len(postings)
        )
        self.phrases = replace(candidates, numbers=local_term_ids.to_numpy())

    def _next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value past all positions if none."""
        base = term_ids.astype(np.int64) << _POSITION_BITS
        return (
            self.postings[np.searchsorted(self.postings, base + min_positions)] - base
        )

    def _intersect(
        self, phrase: np.ndarray, by_rarity: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase indices and starts where every term occurs at its offset or up to ``slop`` words later."""
        term_ids = self.phrases.numbers
        offsets = self.phrases.offsets
        rarest_idx = by_rarity[offsets[phrase]]
        sizes = self.frequencies[term_ids[rarest_idx]]
        positions = self.postings[
            concat_ranges(
                sizes_to_offsets(self.frequencies)[term_ids[rarest_idx]], sizes
            )
        ].astype(np.int32)
        starts = (positions - np.repeat(rarest_idx - offsets[phrase], sizes))[
            :, None
        ] - np.arange(slop + 1)
        candidates = np.sort(
            (np.repeat(phrase, sizes)[:, None] << _POSITION_BITS | starts)[starts >= 0]
        )
        phrase, starts = np.divmod(
            candidates[run_offsets(candidates)[:-1]], 1 << _POSITION_BITS
        )
        for rank in range(1, np.diff(offsets)[phrase].max(initial=0)):
            term_idx = by_rarity[
                np.minimum(offsets[phrase] + rank, offsets[phrase + 1] - 1)
            ]
            expected = starts + term_idx - offsets[phrase]
            is_match = (
                self._next_position(term_ids[term_idx], expected) <= expected + slop
            )
            phrase = phrase[is_match]
            starts = starts[is_match]
        return phrase, starts

    def _follow(self, phrase: np.ndarray, starts: np.ndarray, slop: int) -> np.ndarray:
        """Return stacked phrase, start and end arrays for candidates whose terms occur in order within one document."""
        term_ids = self.phrases.numbers
        offsets = self.phrases.offsets
        lengths = np.diff(self.phrases.offsets)
        ends = starts
        for offset in range(lengths[phrase].max(initial=0)):
            next_positions = self._next_position(
                term_ids.take(offsets[phrase] + offset, mode="clip"), ends
            )
            last_positions = np.where(
                offset < lengths[phrase], next_positions, ends - 1
            )
            is_match = last_positions <= starts + offset + (slop if offset else 0)
            phrase = phrase[is_match]
            starts = starts[is_match]
            ends = last_positions[is_match] + 1
        start_doc, end_doc = np.searchsorted(self.firsts, [starts, ends - 1], "right")
        return np.stack([phrase, starts, ends])[:, start_doc == end_doc]

    def matches(self, slop: int) -> np.ndarray:
        """Return stacked phrase, start and end arrays for all matches, sorted by those keys."""
        offsets = self.phrases.offsets
        frequencies = self.frequencies[self.phrases.numbers]
        min_frequencies = np.minimum.reduceat(frequencies, offsets[:-1])
        candidates = np.flatnonzero(min_frequencies)
        lengths = np.diff(offsets)[candidates]
        term_idx = concat_ranges(offsets[candidates], lengths)
        by_rarity = np.empty(len(frequencies), np.int64)
        by_rarity[term_idx] = term_idx[
            np.lexsort((frequencies[term_idx], sizes_to_segment_ids(lengths)))
        ]
        batches = slices_by_size(
            min_frequencies[candidates] * (slop + 1), CANDIDATES_PER_BATCH
        )
        results = [
            self._follow(*self._intersect(candidates[batch], by_rarity, slop), slop)
            for batch in batches
        ]
        return np.hstack([np.zeros((3, 0), np.int64), *results])


def _get_posting_lists(index: DataFrame, terms: pa.Array) -> DataFrame:
    """Return the posting lists for ``terms`` with their term ID in ``number``, plus the directory rows with ID -1."""
    terms = pa.concat_arrays([pa.array([DIRECTORY_TERM]), terms])
    term_lookup = pa.table(
        {"term": terms, "number": np.arange(len(terms), dtype=np.int32) - 1}
    )
    pruned_index = index.where(
        build_pushdown_filter("term", terms[: MAX_PUSHED_KEYS + 1].to_pylist())
    )
    return pruned_index.join(
        F.broadcast(index.sparkSession.createDataFrame(term_lookup)), "term"
    ).drop("term")


def _prune_segments(
    postings: DataFrame, term_stats: DataFrame, rarest_ids: np.ndarray
) -> DataFrame:
    """Filter the posting lists to segments that contain the rarest term of at least one phrase."""
    rarest_terms = F.broadcast(
        postings.sparkSession.createDataFrame(
            pa.table({"number": np.unique(rarest_ids)})
        )
    )
    segments = saved(
        term_stats.join(rarest_terms, "number", "left_semi")
        .select("segment")
        .distinct(),
        "live-segments",
    )
    return postings.where(build_key_pushdown_filter(segments)).join(
        broadcast_if_small(segments, segments.count()), "segment", "left_semi"
    )


def _search_block(index: DataFrame, texts: pa.Array, slop: int) -> DataFrame:
    """Search one block of phrases, materializing the matches so its broadcast can be freed before the next block."""
    spark = index.sparkSession
    schema = arrow_schema(MATCH_FIELDS)
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    terms, term_ids = words.vocabulary()
    postings = _get_posting_lists(index, terms)
    block = _Phrases(texts, term_ids, words.offsets)
    term_stats = saved(
        postings.where("number >= 0").select("segment", "number", "frequency"),
        "term-frequencies",
    )
    totals = term_stats.groupBy("number").sum("frequency").toArrow()
    rarest_ids = block.rarest_terms(
        np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(terms))
    )
    block = block.take(np.argsort(rarest_ids))
    phrases_bc = spark.sparkContext.broadcast(
        (block.texts, block.numbers, block.offsets, np.sort(rarest_ids))
    )

    def search_segment(rows: pa.Table) -> pa.Table:
        segment = _Segment(rows, _Phrases(*phrases_bc.value[:-1]), phrases_bc.value[-1])
        phrase, starts, ends = segment.matches(slop)
        doc_idx = np.searchsorted(segment.firsts, starts, "right") - 1
        runs = run_offsets(phrase, doc_idx)
        spans = [
            to_list_array(bound - segment.firsts[doc_idx], runs)
            for bound in (starts, ends)
        ]
        doc_idx, matched_phrases = doc_idx[runs[:-1]], segment.phrases.texts.take(
            phrase[runs[:-1]]
        )
        doc_columns = [
            pa.repeat(rows["segment"][0], len(doc_idx)),
            doc_idx,
            segment.doc_ids.take(doc_idx),
        ]
        return pa.table([*doc_columns, matched_phrases, *spans], schema=schema)

    postings = _prune_segments(postings.drop("frequency"), term_stats, rarest_ids)
    matches = saved(
        postings.groupBy("segment").applyInArrow(search_segment, MATCH_FIELDS),
        "matches",
    )
    phrases_bc.destroy()
    return matches


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    block_bytes: int = PHRASE_BLOCK_BYTES,
) -> DataFrame:
    """Find all occurrences of each distinct ``phrase``, with its terms in order and at most ``slop`` intervening terms.

    Returns one ``MATCH_FIELDS`` row per phrase and matching document. ``starts`` and ``ends`` are half-open ranges of
    word positions in the document; only the shortest match from each start is returned. A phrase without terms
    matches nothing.
    """
    if slop < 0:
        raise ValueError("slop cannot be negative")
    phrases = (
        phrases.select("phrase")
        .where(F.size(extract_terms(F.col("phrase"))) > 0)
        .distinct()
    )
    num_blocks = math.ceil(
        (phrases.agg(F.sum(F.octet_length("phrase"))).first()[0] or 0) / block_bytes
    )
    results = []
    for block_id in range(num_blocks):
        texts = phrases.where(
            F.pmod(F.xxhash64("phrase"), F.lit(num_blocks)) == block_id
        ).toArrow()["phrase"]
        if len(texts):
            results.append(_search_block(index, texts.combine_chunks(), slop))
    return (
        reduce(DataFrame.union, results)
        if results
        else index.sparkSession.createDataFrame([], MATCH_FIELDS)
    )
