"""Tests for substring deduplication, checked against a brute-force count of all sliding windows."""

from collections import Counter

import pytest

from itemflow import llm
from itemflow.llm import substring_dedup
from itemflow.llm.substring_dedup import DIFFERENCE_COVERS, cover_period
from itemflow.llm.support import parcels
from tests.frames import collect_multiset, collect_records, rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    TextGenerator,
    create_documents_df,
    make_edge_case_documents,
    split_words,
    with_conflicting_columns,
)


def brute_force_substring_dedup(docs, window):
    tokenized_docs = [split_words(text) for _, text in docs]
    windows = [
        [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized_docs
    ]
    counts = Counter(passage for doc_windows in windows for passage in doc_windows)
    for (doc_id, _), words, doc_windows in zip(docs, tokenized_docs, windows):
        removed_positions = {
            pos
            for start, passage in enumerate(doc_windows)
            if counts[passage] > 1
            for pos in range(start, start + window)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, remaining_words, len(words), len(removed_positions), tuple(
            sorted(removed_positions)
        )


def assert_matches_brute_force(docs_df, docs, window):
    def normalize_row(row):
        removed_positions = tuple(
            pos
            for span in row["removed_spans"]
            for pos in range(span["start"], span["end"])
        )
        return (
            row["doc_id"],
            tuple(split_words(row["text"])),
            row["n_words"],
            row["n_removed"],
            removed_positions,
        )

    actual = collect_records(llm.find_repeated_passages(docs_df, window))
    assert Counter(map(normalize_row, actual)) == Counter(
        brute_force_substring_dedup(docs, window)
    )


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(left - right) % period for left in cover for right in cover} == set(
            range(period)
        )
    assert [cover_period(window) for window in (1, 35, 50, 1000)] == [1, 21, 31, 57]


@pytest.mark.parametrize(
    "direct_buckets", [parcels.MAX_DIRECT_BUCKETS, 2], ids=["directly", "through hubs"]
)
def test_finds_single_window_match_at_every_alignment(
    spark, monkeypatch, direct_buckets
):
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", direct_buckets)
    generator, texts = TextGenerator(1), []
    for left_offset in range(21):
        for right_offset in range(21):
            passage = generator.words(35)
            texts += [
                " ".join(
                    generator.words(offset) + passage + generator.words(offset % 2)
                )
                for offset in (left_offset, right_offset)
            ]
            texts.append(
                " ".join(
                    [*generator.words(left_offset), *passage[:34], f"other{len(texts)}"]
                )
            )
    docs = list(enumerate(texts))
    assert_matches_brute_force(create_documents_df(spark, docs), docs, 35)


@pytest.mark.parametrize("window", [1, 11, 35])
def test_handles_frequent_passages_intra_document_repeats_and_edge_cases(
    spark, monkeypatch, window
):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(substring_dedup, "MAX_REMEMBERED_REPEATS", 50)
    generator = TextGenerator(window)
    passage = generator.text(50)
    repeated_phrase = generator.text(40)
    texts = [
        f"{generator.text(i % 30)}\n{passage}\t{generator.text(i % 7)}"
        for i in range(150)
    ] + [generator.text(70)] * 80
    texts += [
        f"{repeated_phrase} between {repeated_phrase}",
        "la " * 35,
        "lo " * 36,
        "li " * 5000,
        passage.upper(),
    ]
    texts += [" ".join(generator.choices("ab", k=90)) for _ in range(20)]
    docs = [*enumerate(texts), *make_edge_case_documents()]
    assert_matches_brute_force(
        with_conflicting_columns(create_documents_df(spark, docs)), docs, window
    )


def test_dedup_preserves_remaining_whitespace_and_columns(spark):
    texts = [
        " a\n\nb x y  z c\td\n",
        "x\ny z e ",
        "f  x y z\n",
        " x y z ",
        "x y",
        " ",
        None,
    ]
    expected_texts = [" a\n\nb c\td\n", "e ", "f", "dropped", "x y", " ", None]
    deduped_df = llm.drop_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, list(enumerate(texts)))),
        window=3,
    )
    assert collect_multiset(deduped_df) == Counter(
        (doc_id, text, *CONFLICTING_COLUMN_NAMES)
        for doc_id, text in enumerate(expected_texts)
        if text != "dropped"
    )


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_corpus_without_words_is_unchanged(spark, docs):
    assert rows(llm.drop_repeated_passages(create_documents_df(spark, docs))) == docs
