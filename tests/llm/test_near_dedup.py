"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from itemflow import llm
from itemflow.llm import near_dedup
from itemflow.llm.prefix_filter import prefix_buckets
from itemflow.llm.shingle_bags import ShingleBags, overlap_matrix
from tests.frames import collect_multiset, create_df, rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LOWER_ASCII,
    TextGenerator,
    create_documents_df,
    get_component_min_ids,
    make_edge_case_documents,
    split_words,
    with_conflicting_columns,
)
from tests.llm.work import comparisons_in


def shingles(text, width=5):
    words = split_words((text or "").translate(LOWER_ASCII))
    return Counter(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def find_similar_pairs(docs):
    bags = [shingles(text) for _, text in docs]
    sizes = [bag.total() for bag in bags]
    for left, right in combinations(range(len(docs)), 2):
        if sizes[left] and 0.5 < sizes[right] / sizes[left] < 2:
            overlap = (bags[left] & bags[right]).total()
            if 5 * overlap >= 4 * (sizes[left] + sizes[right] - overlap):
                yield left, right


def brute_force_duplicate_clusters(docs):
    ids = [doc_id for doc_id, _ in docs]
    edges = list(find_similar_pairs(docs))
    components = get_component_min_ids(list(range(len(docs))), edges)
    assignments = zip(ids, get_component_min_ids(ids, edges), components)
    return Counter(
        (doc_id, min_id, components.count(component), doc_id == min_id)
        for doc_id, min_id, component in assignments
    )


@pytest.mark.parametrize(
    "weights",
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3, 5], [2, 7]),
        ([1000, 1], [700, 40]),
        ([1] * 900, [2, 1, 0] * 300),
    ],
)
def test_minhash_signatures_estimate_weighted_jaccard_similarity(weights):
    texts = pa.array(
        "".join(f"w{i} " * count for i, count in enumerate(counts))
        for counts in weights
    )
    left, right = ShingleBags.of(texts, 1).signatures(20_000)
    assert (left == right).mean() == pytest.approx(
        np.minimum(*weights).sum() / np.maximum(*weights).sum(), abs=0.012
    )


def test_union_signature_is_elementwise_minimum():
    left = TextGenerator(1).text(300) + " a" * 5
    right = "b " * 70 + "a a"
    union = f"{left} {'b ' * 70}"
    signatures = [
        ShingleBags.of(pa.array([text]), 1).signatures(64)[0]
        for text in (left, right, union)
    ]
    assert list(np.minimum(*signatures[:2])) == list(signatures[2])


def test_overlap_matrix_matches_multiset_intersection():
    generator = TextGenerator(2)
    texts = [
        " ".join(generator.choices("abcd", k=generator.randint(1, 900)))
        for _ in range(30)
    ]
    bags = ShingleBags.of(pa.array(texts), 5)
    indices = np.arange(30)
    shingle_counts = [shingles(text) for text in texts]
    expected = [
        [(left & right).total() for right in shingle_counts[10:]]
        for left in shingle_counts[:20]
    ]
    assert (
        overlap_matrix(bags.as_sets(), bags.sizes, indices[:20], indices[10:]).tolist()
        == expected
    )


@pytest.mark.parametrize("crowded", [near_dedup.CROWDED_BUCKET, 3])
def test_clusters_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(near_dedup, "CROWDED_BUCKET", crowded)
    monkeypatch.setattr(near_dedup, "CHUNK_DOCUMENTS", 16)
    generator = TextGenerator(3)
    base_text = generator.text(150)
    passage = generator.text(80)
    edit_chain = [generator.text(120)]
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    texts = (
        [base_text] * 40
        + [generator.edited(base_text, generator.randint(1, 6)) for _ in range(70)]
        + edit_chain
    )
    texts += [
        f"{passage} {generator.text(generator.randint(4, 25))}" for _ in range(50)
    ]
    generator.shuffle(texts)
    docs = list(enumerate(texts))
    assert collect_multiset(
        llm.find_near_duplicates(create_documents_df(spark, docs))
    ) == brute_force_duplicate_clusters(docs)


def test_finds_near_duplicates_in_templated_text_with_bounded_comparisons(spark):
    generator = TextGenerator(5)
    template, num_docs = generator.text(80), 6000
    texts = [f"{template} {generator.text(20)}" for _ in range(num_docs)]
    near_duplicates = [f"{text.rpartition(' ')[0]} changed" for text in texts[:300]]
    with comparisons_in(near_dedup) as comparisons:
        clusters_df = llm.find_near_duplicates(
            create_documents_df(spark, enumerate(texts + near_duplicates))
        )
    assert dict(rows(clusters_df.select("doc_id", "class_id"))) == {
        doc_id: doc_id % num_docs for doc_id in range(num_docs + 300)
    }
    assert sum(comparisons) < 30 * num_docs


def test_prefix_filter_keeps_all_similar_pairs_and_prunes_most_others(spark):
    generator = TextGenerator(6)
    passages = [generator.text(length) for length in (80, 80, 12, 6, 6, 3)] + [
        "la la la la la la"
    ]
    texts = [
        " ".join(
            [
                *generator.choices(passages, k=3),
                *generator.words(generator.randrange(25)),
            ]
        )
        for _ in range(300)
    ]
    nodes_df = create_df(
        spark,
        "node long, root long, text string",
        [(i, i, text) for i, text in enumerate(texts)],
    )
    buckets_df = (
        prefix_buckets(nodes_df, 0.8, 5)
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("node")))
    )
    candidate_pairs = {
        pair for _, nodes in rows(buckets_df) for pair in combinations(nodes, 2)
    }
    similar_pairs = set(find_similar_pairs(list(enumerate(texts))))
    assert (
        len(similar_pairs) > 100
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < 300 * 299 / 2 / 5
    )


def make_dedup_edge_cases():
    generator = TextGenerator(4)
    words = generator.words(54)
    phrase = generator.text(7) + " "
    texts = [
        " ".join(words),
        " ".join(words[:44]),
        " ".join(words[11:]),
        phrase * 10,
        phrase * 20,
        phrase * 21,
    ]
    texts += ["two words", "TWO\nwords", "two", "words two", "É", "é"]
    return [
        *enumerate(texts),
        (None, "two"),
        (3, "two words"),
        *make_edge_case_documents(),
    ]


def test_handles_threshold_boundary_repeated_shingles_short_texts_and_edge_cases(spark):
    actual = collect_multiset(
        llm.find_near_duplicates(
            with_conflicting_columns(
                create_documents_df(spark, make_dedup_edge_cases())
            )
        )
    )
    assert actual == brute_force_duplicate_clusters(make_dedup_edge_cases())
    assert {
        (1, 0, 2, False),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (5, 4, 2, False),
        (-2, -2, 1, True),
    } <= set(actual)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = make_dedup_edge_cases()
    min_ids = get_component_min_ids(
        [doc_id for doc_id, _ in docs], find_similar_pairs(docs)
    )
    expected = {
        (*doc, *CONFLICTING_COLUMN_NAMES)
        for doc, class_id in zip(docs, min_ids)
        if doc[0] == class_id
    }
    assert collect_multiset(
        llm.drop_near_duplicates(
            with_conflicting_columns(create_documents_df(spark, docs))
        )
    ) == Counter(expected)


def test_empty_corpus_produces_no_clusters(spark):
    assert rows(llm.find_near_duplicates(create_documents_df(spark, []))) == []
