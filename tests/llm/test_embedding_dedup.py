"""Tests for near-duplicate embedding detection against a brute-force pairwise comparison."""

import math
from collections import Counter
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from itemflow import llm
from itemflow.llm import embedding_dedup
from itemflow.llm.e8 import NEIGHBOURS, nearest_points
from tests.frames import collect_multiset, create_df, rows
from tests.llm.corpora import get_component_min_ids, with_conflicting_columns
from tests.llm.work import comparisons_in

SCHEMA = "vec_id bigint, embedding array<double>, topic int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    lattice_points = nearest_points(points)
    assert len(NEIGHBOURS) == 240 and set(np.square(NEIGHBOURS).sum(axis=1)) == {2}
    assert (lattice_points.sum(axis=1) % 2 == 0).all() and (
        lattice_points % 1 == lattice_points[:, :1] % 1
    ).all()
    min_neighbour_sq_distances = (
        np.square(points[:, None] - lattice_points[:, None] - NEIGHBOURS)
        .sum(axis=2)
        .min(axis=1)
    )
    assert (
        np.square(points - lattice_points).sum(axis=1) <= min_neighbour_sq_distances
    ).all()


def test_multi_probe_finds_threshold_pairs_with_few_false_positives():
    rng = np.random.default_rng(1)
    for dimensions in (16, 64, 300):
        vectors = normalize_vectors(rng.normal(size=(1000, dimensions)))
        left, right = (
            llm.LatticeHash().cells(batch, 0.14**0.5)
            for batch in (vectors, make_vectors_at_cosine(vectors, 0.93, rng))
        )
        collisions = left == right[:, :, :1]
        assert (
            collisions.any(axis=(1, 2)).mean()
            >= 0.985
            > collisions[:, :, 0].any(axis=1).mean()
        )
        assert (left[1:] == right[:-1, :, :1]).any(axis=(1, 2)).mean() < 0.01


@pytest.mark.parametrize("size", [0, 10**8, 10**10])
def test_hash_has_high_recall_at_threshold_for_any_row_count(size):
    rng = np.random.default_rng(3)
    lattice = llm.LatticeHash.for_rows(size)
    vectors = normalize_vectors(rng.normal(size=(1000, 64)))
    left, right = (
        lattice.cells(batch, 0.14**0.5)
        for batch in (vectors, make_vectors_at_cosine(vectors, 0.93, rng))
    )
    assert (left == right[:, :, :1]).any(axis=(1, 2)).mean() >= 0.985


def test_hash_sized_for_more_rows_has_fewer_false_positives():
    vectors = normalize_vectors(np.random.default_rng(4).normal(size=(20_000, 64)))

    def count_collisions(n_rows):
        cells = replace(llm.LatticeHash.for_rows(n_rows), tables=1).cells(
            vectors, 0.14**0.5
        )[:, 0]
        return np.isin(cells[:, 1:], cells[:, 0]).sum()

    assert 30 * count_collisions(10**8) < count_collisions(10**6)


def test_hash_is_sized_for_largest_group_and_finer_hash_counts_links_once(spark):
    rng = np.random.default_rng(5)
    vectors = normalize_vectors(rng.normal(size=(20, 64)))
    vectors = np.vstack([vectors, make_vectors_at_cosine(vectors, 0.96, rng)])
    paired_rows = [(i, vector, 1) for i, vector in enumerate(vectors.tolist())]
    singleton_rows = [
        (100 + i, [1.0, 2.0], topic) for i, topic in enumerate([2, *[None] * 50])
    ]
    with mock.patch.object(
        llm.LatticeHash, "for_rows", return_value=llm.LatticeHash.for_rows(10**8)
    ) as mock_for_rows:
        lattice = embedding_dedup._build_lattice_hash(
            create_df(spark, SCHEMA, paired_rows + singleton_rows).withColumnRenamed(
                "topic", "group"
            )
        )
    mock_for_rows.assert_called_once_with(len(paired_rows))
    result_df = llm.find_similar_embeddings(
        create_df(spark, SCHEMA, paired_rows), lattice=lattice
    )
    assert collect_multiset(result_df) == Counter(
        (i, 1, i % 20, i < 20) for i in range(40)
    )


def test_links_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CHUNK_VECTORS", 8)
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(100, 64)))
    cluster = make_vectors_at_cosine(base_vectors[[0] * 120], 0.99, rng)
    chain = [base_vectors[1:2]]
    # The arc is too wide to form a single clique, and no pair is so close to the threshold that hashing might miss it.
    arc = np.radians([0, 14, 28] * 15)[:, None]
    arc = make_vectors_at_cosine(
        np.cos(arc) * base_vectors[40]
        + np.sin(arc) * make_vectors_at_cosine(base_vectors[40:41], 0, rng),
        0.9999,
        rng,
    )
    for _ in range(10):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            arc,
            *chain[1:],
            make_vectors_at_cosine(base_vectors[2:30], 0.9299, rng),
            3 * cluster[[0] * 40],
        ]
    )
    topics = (np.arange(len(vectors)) % 7 == 6).astype(int)
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        topics[:, None] == topics
    )
    components = get_component_min_ids(ids, zip(*np.nonzero(adjacency)))
    expected = [
        (vec_id, n_matches - 1, min_id, vec_id == min_id)
        for vec_id, n_matches, min_id in zip(ids, adjacency.sum(axis=1), components)
    ]
    embeddings_df = create_df(
        spark, SCHEMA, zip(ids, vectors.tolist(), topics.tolist())
    ).repartition(3)
    assert collect_multiset(
        llm.find_similar_embeddings(embeddings_df, within="topic")
    ) == Counter(expected)


def test_loose_cluster_comparisons_are_not_repeated_across_hash_tables(spark):
    rng, n_rows = np.random.default_rng(6), 8000
    vectors = make_vectors_at_cosine(
        normalize_vectors(rng.normal(size=(1, 64)))[[0] * n_rows], 0.94**0.5, rng
    )
    with comparisons_in(embedding_dedup) as comparisons:
        result_df = llm.find_similar_embeddings(
            create_df(spark, SCHEMA, enumerate(vectors.tolist()))
        )
    link_counts, components = np.array(
        rows(result_df.orderBy("vec_id").select("n_links", "component_id"))
    ).T
    expected = np.concatenate(
        [(batch @ vectors.T >= 0.93).sum(axis=1) - 1 for batch in np.split(vectors, 8)]
    )
    assert (
        (link_counts <= expected).all()
        and link_counts.sum() >= 0.99 * expected.sum()
        and not components.any()
    )
    assert sum(comparisons) <= n_rows * (n_rows - 1)


@pytest.mark.parametrize("density", [0.02, 0.1, 0.9])
def test_spanning_edges_are_sparse_and_preserve_connected_components(density):
    adjacency = np.random.default_rng(7).random((30, 40)) < density

    def get_components(row_indices, col_indices):
        return get_component_min_ids(
            list(range(70)), zip(row_indices, 30 + col_indices)
        )

    assert get_components(
        *embedding_dedup._spanning_edges(adjacency)
    ) == get_components(*np.nonzero(adjacency))
    assert len(embedding_dedup._spanning_edges(adjacency)[0]) < 200


def test_invalid_vectors_have_no_links_and_null_or_duplicate_ids_are_allowed(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    singleton_rows = [
        (10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0, 0.0], 1),
        (33, [-1.0, -2.0], 1),
    ]
    linked_rows = [
        (2, [1.0, 2.0], 1),
        (2, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (1, [1e-300, 2.1e-300], 1),
    ]
    result_df = llm.find_similar_embeddings(
        with_conflicting_columns(
            create_df(spark, SCHEMA, singleton_rows + linked_rows)
        ),
        within="topic",
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows] + [
        (vec_id, 3, 1, vec_id == 1) for vec_id, _, _ in linked_rows
    ]
    assert collect_multiset(result_df) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(llm.find_similar_embeddings(create_df(spark, SCHEMA, []))) == []
