"""Tests for the array and query plan helpers shared by the corpus operators."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from itemflow.llm.support import frames
from itemflow.llm.support.arrays import window_hashes
from itemflow.llm.support.links import union_edges
from itemflow.llm.support.tiles import deal_tiles, split_tile_sides, rebatch_by_tile
from itemflow.llm.support.training import sample_per_label
from itemflow.llm.support.words import ALPHANUMERIC, Words
from tests.frames import (
    NO_BROADCAST_CONF,
    collect_multiset,
    configured,
    create_df,
    get_physical_plan,
    rows,
)
from tests.llm.corpora import LOWER_ASCII, get_component_min_ids, split_words

texts = st.lists(
    st.none() | st.text("aAb9é\U0001f552\x00.\x1c \n\x0b\xa0", max_size=40),
    min_size=1,
    max_size=8,
)


@settings(max_examples=200)
@given(texts)
def test_word_splitting_matches_regex_and_hashes_identify_words(input_texts):
    sliced = pa.array(["before", *input_texts], pa.string())[1:]
    words = Words.of(sliced)
    expected = [word for text in input_texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert list(words.counts) == [len(split_words(text)) for text in input_texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )
    terms = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        " ".join(filter(None, input_texts)).translate(LOWER_ASCII),
    )
    assert Words.of(sliced, ALPHANUMERIC, lower=True).strings().to_pylist() == terms


def test_window_hashes_are_position_independent():
    values = np.random.default_rng(0).integers(1, 3, 500, dtype=np.uint64)
    windows = [tuple(values[start : start + 6]) for start in range(495)]
    hashes = window_hashes(values, np.arange(495), 6)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@settings(max_examples=100)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_union_find_maps_each_node_to_component_min_id(edges):
    roots = np.arange(20)
    for edge_batch in (edges[::2], edges[1::2]):
        union_edges(roots, *np.array(edge_batch, int).reshape(-1, 2).T)
    assert list(roots) == get_component_min_ids(list(range(20)), edges)


def test_skewed_cell_splits_into_bounded_tiles_covering_each_pair_once(spark):
    members = [(7, node, 1, node % 3 > 0, node % 3 < 2) for node in range(150)] + [
        (8, 0, 1, True, False)
    ]
    members_df = create_df(
        spark,
        "cell long, node long, load long, probes boolean, resides boolean",
        members,
    )
    tiled_table = deal_tiles(
        members_df, spark.range(150).toDF("node"), chunk_load=20
    ).toArrow()
    pair_counts = Counter()
    for batch, offsets in rebatch_by_tile(tiled_table.to_batches(max_chunksize=13)):
        nodes = batch["node"].to_numpy()
        for left, right in split_tile_sides(batch, offsets):
            assert max(len(left), len(right)) <= 40
            pair_counts.update(product(nodes[left], nodes[right]))
    assert pair_counts == Counter(
        (a, b) for a, b in product(range(150), repeat=2) if a % 3 > 0 and b % 3 < 2
    )


def test_stratified_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    labeled_df = spark.range(3000).withColumn(
        "label", F.when(F.col("id") < 10, "rare").when(F.col("id") > 99, "common")
    )
    sample = rows(sample_per_label(labeled_df, F.xxhash64("id"), 200))
    assert 150 < len(sample) <= 200
    assert Counter(label for _, label in sample)["rare"] == 10
    assert (
        rows(sample_per_label(labeled_df.repartition(3), F.xxhash64("id"), 200))
        == sample
    )


def test_keys_are_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 3)
    with configured(spark, NO_BROADCAST_CONF):
        for num_keys in (3, 4):
            filtered_df = frames.filter_by_keys(
                spark.range(6), F.col("id"), spark.range(num_keys), "left_anti"
            )
            assert ("Broadcast" in get_physical_plan(filtered_df)) == (num_keys == 3)
            assert collect_multiset(filtered_df) == Counter(zip(range(num_keys, 6)))
