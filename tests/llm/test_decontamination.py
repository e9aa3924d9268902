"""Tests for phrase search and benchmark decontamination against a brute-force scan."""

import re
from collections import Counter
from unittest import mock

import pytest
from pyspark import Broadcast

from itemflow import llm
from itemflow.llm import positional_index
from itemflow.plans.materialize import saved
from tests.frames import collect_multiset, create_df, collect_records, rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    LOWER_ASCII,
    TextGenerator,
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.scans import count_scanned_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def scan(words, phrase, slop=0):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        window = iter(enumerate(words[start : start + len(phrase) + slop], start + 1))
        ends = [
            next((end for end, word in window if word == term), None) for term in phrase
        ]
        if None not in ends:
            yield start, ends[-1]


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_search_matches_brute_force(spark, monkeypatch, out_dir, slop):
    monkeypatch.setattr(positional_index, "SEGMENT_BYTES", 400)
    generator = TextGenerator(slop)
    vocabulary = ["the"] * 6 + ["A", "b,", "é", "7", "rare-word"]
    docs = list(
        enumerate(
            [
                None,
                *(
                    " ".join(generator.choices(vocabulary, k=generator.randrange(25)))
                    for _ in range(60)
                ),
            ]
        )
    )
    phrases = {
        " ".join(generator.choices(vocabulary, k=generator.randint(1, 6)))
        for _ in range(60)
    } | {"the absent"}
    llm.build_index(create_documents_df(spark, docs), out_dir)
    phrases_df = create_df(
        spark, "phrase string", zip([*phrases, *phrases, None, "", "?!"])
    )
    results = collect_records(
        llm.find_phrases(
            llm.open_index(spark, out_dir), phrases_df, slop, block_bytes=400
        )
    )
    matches = [
        (row["doc_id"], row["phrase"], *span)
        for row in results
        for span in zip(row["starts"], row["ends"])
    ]
    assert Counter(matches) == Counter(
        (doc_id, phrase, *span)
        for doc_id, text in docs
        for phrase in phrases
        for span in scan(tokenize(text), tokenize(phrase), slop)
    )


def test_rare_phrase_search_scans_small_fraction_of_multi_file_index(
    spark, monkeypatch
):
    monkeypatch.setattr(positional_index, "SEGMENT_BYTES", 1 << 16)
    monkeypatch.setattr(positional_index, "LISTS_PER_PAGE", 100)
    texts = [TextGenerator(seed).text(500) for seed in range(600)]
    index = llm.build_index(
        create_documents_df(spark, enumerate(texts)).repartition(12)
    )
    phrase = texts[77].split()[40:46]
    scanned_row_counts = []

    def record_scan_and_save(df, label):
        scanned_row_counts.append(count_scanned_rows(df))
        return saved(df, label)

    monkeypatch.setattr(positional_index, "saved", record_scan_and_save)
    matches_df = llm.find_phrases(
        index, create_df(spark, "phrase string", [(" ".join(phrase),)])
    )
    assert rows(matches_df.select("doc_id", "starts")) == [(77, [40])]
    assert len(index.inputFiles()) == 12
    assert 0 < sum(scanned_row_counts) < index.count() / 10


@pytest.fixture(scope="module")
def leaky():
    """Return benchmark items and (doc_id, text, expected hit positions, expected item IDs) test cases."""
    words = [f"w{i}" for i in range(30)]
    question = " ".join(words)
    items = [(10, question), (10, question), (9, " ".join(words[20:])), (3, "Short É")]
    items += [(None, "no id"), (4, None), (5, "!")]
    return items, [
        (1, f"before {question.upper()}, after", range(1, 31), [9, 10]),
        (2, "-".join(words[3:13]), range(10), [10]),
        (3, " ".join(words[:9]), [], []),
        (4, " ".join(words[9:18]), [], []),
        (5, "a short É b SHORT\nÉ short é", [1, 2, 4, 5], [3]),
        (5, "the same id but clean", [], []),
        (None, "has no id", [1, 2], []),
        (6, " ".join([*words[:5], "inserted", *words[5:10]]), [], []),
        *((doc_id, text, [], []) for doc_id, text in make_edge_case_documents()),
    ]


def test_find_contamination_reports_words_in_matching_ngrams(spark, leaky):
    items, cases = leaky
    index = llm.build_index(
        with_conflicting_columns(
            create_documents_df(spark, [case[:2] for case in cases])
        )
    )
    benchmark_df = with_conflicting_columns(create_df(spark, BENCHMARK_SCHEMA, items))
    actual = rows(llm.find_contamination(index, benchmark_df).drop("row"))
    expected = [
        (doc_id, len(tokenize(text)), list(hits), item_ids, bool(hits))
        for doc_id, text, hits, item_ids in cases
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    slop_matches_df = llm.find_contamination(index, benchmark_df, slop=1).where(
        "doc_id = 6"
    )
    assert rows(slop_matches_df.select("hit_words", "item_ids")) == [
        (list(range(11)), [10])
    ]


def test_drops_only_contaminated_rows(spark, leaky):
    items, cases = leaky
    docs = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    expected = Counter(
        (doc_id, text, *CONFLICTING_COLUMN_NAMES)
        for doc_id, text, hits, _ in cases
        if not hits
    )
    assert (
        collect_multiset(
            llm.drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, items))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_handles_empty_documents_or_benchmark(spark, docs, items):
    assert (
        rows(
            llm.drop_contaminated(
                create_documents_df(spark, docs),
                create_df(spark, BENCHMARK_SCHEMA, items),
            )
        )
        == docs
    )


def test_each_phrase_block_is_destroyed_before_next_broadcast(spark):
    texts = [TextGenerator(seed).text(12) for seed in range(12)]
    index = llm.build_index(create_documents_df(spark, enumerate(texts)))
    phrases_df = create_df(spark, "phrase string", zip(texts))
    calls = mock.Mock()
    calls.broadcast.side_effect, calls.destroy.side_effect = (
        spark.sparkContext.broadcast,
        Broadcast.destroy,
    )
    with (
        mock.patch.object(spark.sparkContext, "broadcast", calls.broadcast),
        mock.patch.object(Broadcast, "destroy", lambda block: calls.destroy(block)),
    ):
        matches_df = llm.find_phrases(
            index, phrases_df, block_bytes=len("".join(texts).encode()) - 1
        )
    assert [name for name, *_ in calls.mock_calls] == ["broadcast", "destroy"] * 2
    assert sorted(rows(matches_df.select("doc_id", "phrase"))) == list(enumerate(texts))
