"""Tests for hard negative mining against brute-force scoring of every row for every anchor."""

import math
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from itemflow import llm
from itemflow.llm import hard_negatives
from itemflow.llm.queries import TRAINING_TRIPLES_SQL, training_triples
from itemflow.llm.shared_lists import BandedTopKSearch, Vectors, cluster_anchors
from itemflow.sources.tables import table_path
from tests.compare import assert_tables_equal
from tests.frames import (
    collect_multiset,
    configured,
    create_df,
    get_physical_plan,
    rows,
)
from tests.llm.corpora import with_conflicting_columns
from tests.shuffles import FULL_PATHS_CONF, find_shuffled_scans

SCHEMA = "vec_id bigint, embedding array<double>, topic string"
MANY_TIES_OPTIONS = {
    "scale": 2,
    "positives": 3,
    "negatives": 4,
    "least_percent": 0,
    "most_percent": 100,
}


def run_hard_negative_mining(spark, records, spacing=10, **options):
    labelled_df = (
        with_conflicting_columns(create_df(spark, SCHEMA, records))
        .withColumn("label", F.col("topic"))
        .repartition(3)
    )
    return llm.mine_hard_negatives(
        labelled_df, F.col("vec_id") % spacing == 0, **options
    )


def brute_force_triples(
    records,
    spacing=10,
    positives=5,
    negatives=10,
    least_percent=30,
    most_percent=90,
    scale=256,
):
    valid_rows = [
        (vec_id, [math.floor(scale * value) for value in vector], label)
        for vec_id, vector, label in records
        if label is not None
        and vector is not None
        and None not in vector
        and all(map(math.isfinite, vector))
    ]
    triples = Counter()
    for anchor_index, (anchor_id, anchor, anchor_label) in enumerate(valid_rows):
        if anchor_id is None or anchor_id % spacing:
            continue
        candidates = valid_rows[:anchor_index] + valid_rows[anchor_index + 1 :]
        scored = [
            (sum(a * b for a, b in zip(anchor, vector)), vec_id, label)
            for vec_id, vector, label in candidates
        ]
        scored.sort(key=lambda row: (-row[0], row[1] is None, row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label
        ][:positives]:
            band = [
                row
                for row in scored
                if least_percent * positive_score
                <= 100 * row[0]
                <= most_percent * positive_score
            ]
            for rank, (score, vec_id, _) in enumerate(
                [row for row in band if row[2] != anchor_label][:negatives], 1
            ):
                triples[
                    anchor_id, positive_id, rank, vec_id, positive_score, score
                ] += 1
    return triples


def generate_clustered_vectors(rng, size, dimensions=16, noise=0.05):
    centroids = rng.normal(size=(12, dimensions))
    return centroids[rng.integers(12, size=size)] + noise * rng.normal(
        size=(size, dimensions)
    )


@pytest.mark.parametrize("options", [{}, MANY_TIES_OPTIONS, {"scale": 2**27}])
def test_triples_match_brute_force_across_anchor_blocks(spark, monkeypatch, options):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 50)
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [
            generate_clustered_vectors(rng, 500),
            rng.normal(size=(300, 16)) * rng.random((300, 1)),
        ]
    )
    vectors = np.vstack([vectors, vectors[[0] * 400]])
    labels = rng.choice(["common"] * 3 + ["a", "b", "c"], len(vectors))
    records = list(
        zip(
            (rng.permutation(len(vectors)) - 100).tolist(),
            vectors.tolist(),
            labels.tolist(),
        )
    )
    expected = brute_force_triples(records, **options)
    assert len(expected) > 1000
    assert (
        collect_multiset(run_hard_negative_mining(spark, records, **options))
        == expected
    )


def test_candidates_are_not_shuffled_and_pilot_search_prunes_without_changing_output(
    spark, monkeypatch
):
    search_results = []
    original_search = hard_negatives._Blocks._best_by_block

    def record_search(*args):
        search_results.append(original_search(*args))
        return search_results[-1]

    monkeypatch.setattr(hard_negatives._Blocks, "_best_by_block", record_search)
    monkeypatch.setattr(hard_negatives, "BLOCK_CANDIDATES", 100)
    rng = np.random.default_rng(2)
    n_rows = 3600
    n_blocks = 36
    # The rare label's score bands still have fewer than k results after the pilot search.
    labels = ["rare"] * 3 + rng.choice(["a", "b", "c"], n_rows - 3).tolist()
    records = list(zip(range(n_rows), rng.normal(size=(n_rows, 8)).tolist(), labels))
    expected = brute_force_triples(records, spacing=200, **MANY_TIES_OPTIONS)
    assert (
        collect_multiset(
            run_hard_negative_mining(spark, records, spacing=200, **MANY_TIES_OPTIONS)
        )
        == expected
    )
    _, _, pilot_df, remaining_df = search_results
    assert pilot_df.count() + remaining_df.count() < n_blocks * len(expected) / 2
    with configured(spark, FULL_PATHS_CONF):
        plan = get_physical_plan(remaining_df.select("*"))
    assert "/candidates-" in plan and not any(
        "/candidates-" in scan for scan in find_shuffled_scans(plan)
    )


def test_search_terminates_early_with_exact_results_for_tight_clusters():
    rng = np.random.default_rng(1)
    values = np.floor(256 * generate_clustered_vectors(rng, 20_000)).astype(np.int64)
    candidates = Vectors(
        values, np.arange(len(values)), rng.integers(3, size=len(values))
    )
    anchors = Vectors(values[:400], candidates.keys[:400], candidates.labels[:400])
    search = BandedTopKSearch(
        anchors,
        candidates,
        (np.ones(400, int), np.full(400, -(2**63)), np.full(400, 2**62)),
        5,
        True,
    )
    anchor_indices, candidate_indices, _ = search.results(
        cluster_anchors(anchors.values)
    )
    scores = np.where(
        anchors.labels[:, None] == candidates.labels,
        anchors.values @ values.T,
        -(2**62),
    )
    np.fill_diagonal(scores, -(2**62))
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert sorted(zip(anchor_indices, candidate_indices)) == sorted(
        (i, j) for i in range(400) for j in expected[i]
    )
    assert search.scored < 0.2 * scores.size


def test_handles_edge_case_rows_and_score_band_boundaries(spark):
    records = [
        (0, [1.0], "a"),
        (1, [100.0], "a"),
        (2, [0.0], "a"),
        (3, [-5.0], "a"),
        (10, [], "b"),
        (20, [1.0], "alone"),
    ]
    records += [
        (31 + i, [score, 7.0], "b")
        for i, score in enumerate([29.0, 30.0, 90.0, 90.9, 91.0, -2.0])
    ]
    records += [
        (None, [90.0], "b"),
        (41, [50.0], "b"),
        (41, [50.0], "b"),
        (42, [60.0], None),
    ]
    records += [
        (50, vector, "b")
        for vector in (None, [60.0, None], [60.0, math.nan], [60.0, -math.inf])
    ]
    actual = collect_multiset(run_hard_negative_mining(spark, records, scale=1))
    assert actual == brute_force_triples(records, scale=1)
    assert [row[3] for row in sorted(row for row in actual if row[:2] == (0, 1))] == [
        33,
        34,
        None,
        41,
        41,
        32,
    ]
    assert [row[1:4] for row in actual if row[:2] in ((0, 2), (0, 3))] == [(2, 1, 10)]


@pytest.mark.parametrize(
    "table", [[], [(1, [1.0], "a")], [(0, [1.0], "a")], [(0, None, None)]]
)
def test_insufficient_rows_return_no_triples(spark, table):
    assert rows(run_hard_negative_mining(spark, table)) == []


def test_raises_on_int64_score_overflow(spark):
    with pytest.raises(PythonException, match="64 bits"):
        run_hard_negative_mining(spark, [(0, [1e9], "a"), (1, [1e9], "a")]).collect()


def test_training_triples_match_reference_sql(spark, sample_dir):
    path = table_path(sample_dir, "embeddings")
    connection = duckdb.connect()
    connection.read_parquet(path).create_view("embeddings")
    expected = connection.sql(TRAINING_TRIPLES_SQL).to_arrow_table()
    assert len(expected) == 250
    assert_tables_equal(training_triples(spark.read.parquet(path)).toArrow(), expected)
