"""Tests for tokenization and sequence packing: lossless round trips and packing efficiency."""

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from itemflow import llm
from itemflow.llm import tokens
from itemflow.llm.packing import find_best_fit_combination, plan_bins
from itemflow.llm.tables import TOKENIZER_FILE, tokenizer_path
from tests.frames import create_df, collect_records, rows
from tests.llm.corpora import (
    TextGenerator,
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

# Fragments for which per-word tokenization could differ from tokenizing the full text.
EDGE_CASE_FRAGMENTS = [
    "it",
    "'s",
    "'LL",
    " ",
    "\n",
    " ",
    "\x1c",
    "e",
    "́",
    "ΟΣ",
    "~",
    "12",
    ".",
    "<|endoftext|>",
    "\x00",
]
EDGE_CASE_FRAGMENTS += [
    " ",
    " ",
    ",",
    "J",
    "\u030c",
    "É",
    "İ",
    "ß",
    "Я",
    "<|ENDOFTEXT|>",
]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 500)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    generator = TextGenerator(0)
    encoder = tokens.Encoder(tokenizer.to_str())
    for batch_index in range(8):
        texts = [
            (
                "".join(generator.choices(EDGE_CASE_FRAGMENTS, k=size))
                if batch_index % 2
                else generator.text(size)
            )
            for size in range(40)
        ]
        ids, sizes = encoder.encode(pa.array([*texts, None]))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in [*texts, ""]
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])
        ] == expected


@settings(max_examples=150)
@given(st.lists(st.integers(1, 20), max_size=8), st.integers(0, 40))
def test_best_fit_combination_is_optimal(lengths, capacity):
    length_counts = Counter(lengths)
    best_fit = find_best_fit_combination(sorted(length_counts), length_counts, capacity)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert best_fit <= length_counts
    assert sum(best_fit.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_plan_uses_fewer_bins_than_greedy_packing():
    assert (
        sum(num_bins for _, num_bins in plan_bins(Counter([5, 4, 4, 3, 2, 2]), 10)) == 2
    )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(0)
    sample = Counter(
        min(2048, math.ceil(rng.lognormvariate(6.3, 0.8))) for _ in range(20_000)
    )
    histogram = Counter(
        {
            length: count * 10**6 + rng.randrange(1000)
            for length, count in sample.items()
        }
    )
    plan = list(plan_bins(histogram, 2048))
    packed_counts = Counter()
    for combination, num_bins in plan:
        assert sum(combination.elements()) <= 2048
        packed_counts.update(
            {length: count * num_bins for length, count in combination.items()}
        )
    assert packed_counts == histogram
    assert len(plan) < 3 * 2048
    assert (
        sum(num_bins for _, num_bins in plan)
        < 1.001 * sum(length * count for length, count in histogram.items()) / 2048
    )


def test_packed_sequences_round_trip_all_documents(spark):
    generator = TextGenerator(1)
    capacity = 64
    tokenizer = Tokenizer.from_file(tokenizer_path())
    docs = [
        *enumerate(generator.text(generator.randrange(40)) for _ in range(200)),
        (200, "a " * 63),
        (201, "a " * 64),
    ]
    docs += make_edge_case_documents()
    pieces_df = llm.tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, docs)),
        tokenizer_path(),
        capacity,
    )
    packed_df = llm.pack_pieces(
        with_conflicting_columns(pieces_df).withColumn("offset", pieces_df.token_ids),
        capacity,
    )
    sequences = {
        row["sequence_id"]: row["token_ids"]
        for row in collect_records(llm.assemble_sequences(packed_df))
    }

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in collect_records(packed_df.orderBy("sequence_id", "offset")):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
        ids = np.frombuffer(sequences[row["sequence_id"]], "<u4")[
            row["offset"] : row["offset"] + row["length"]
        ]
        actual[row["doc_id"], row["piece"], row["start"], tuple(ids.tolist())] += 1
    expected = Counter()
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        starts = enumerate(range(0, len(ids), capacity))
        expected.update(
            (doc_id, piece, start, tuple(ids[start : start + capacity]))
            for piece, start in starts
        )
    assert actual == expected
    assert max(sequence_lengths.values()) == capacity
    assert (
        len(sequence_lengths)
        <= math.ceil(sum(sequence_lengths.values()) / capacity) + 2
    )


def test_empty_corpus_produces_no_sequences(spark):
    assert (
        rows(
            llm.pack_pieces(
                llm.tokenize_into_pieces(
                    create_documents_df(spark, []), tokenizer_path()
                )
            )
        )
        == []
    )


def test_rejects_pieces_with_invalid_lengths(spark):
    pieces_df = create_df(
        spark,
        "doc_id long, piece int, length long",
        [(1, 0, 9), (2, 0, None), (3, 0, 0), (4, 0, 8)],
    )
    with pytest.raises(ValueError, match="3 pieces"):
        llm.pack_pieces(pieces_df, capacity=8)
