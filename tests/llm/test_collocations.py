"""Tests for frequent phrase and collocation mining against brute-force n-gram counts."""

import re
from collections import Counter, defaultdict

import pytest

from itemflow import llm
from itemflow.llm import frequent_phrases
from itemflow.llm.collocations import rank_collocations
from itemflow.llm.support import parcels
from tests.frames import collect_multiset, create_df, rows
from tests.llm.corpora import (
    LOWER_ASCII,
    TextGenerator,
    make_edge_case_documents,
    with_conflicting_columns,
)

COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "n_words",
    "score",
)


def create_corpus_df(spark, docs):
    return with_conflicting_columns(
        create_df(spark, "lang string, text string", docs)
    ).repartition(3)


def count_ngrams(docs, max_words):
    counts = Counter()
    for lang, text in docs:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER_ASCII)
        ):
            words, lang = re.findall(r"[^\x20\x09]+", clause), (
                "und" if lang is None else lang
            )
            counts[lang, ""] += len(words)
            for width in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(words[start : start + width]))
                    for start in range(len(words) - width + 1)
                )
    return counts


def ranked(counts, min_count, limit, subsumed_percent):
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and " " in key[1]
    }
    scored_by_lang = defaultdict(list)
    for (lang, phrase), count in candidates.items():
        others = (
            (other, other_count)
            for (other_lang, other), other_count in candidates.items()
            if other_lang == lang and other != phrase
        )
        if all(
            100 * other_count < subsumed_percent * count
            for other, other_count in others
            if f" {phrase} " in f" {other} "
        ):
            words, n_words = phrase.split(" "), counts[lang, ""]
            split_counts = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            score, _, left_count, right_count = min(
                (1000 * count * n_words // (x * y), k, x, y)
                for k, (x, y) in enumerate(split_counts)
            )
            scored_by_lang[lang].append(
                (phrase, count, left_count, right_count, n_words, score)
            )
    return Counter(
        (lang, rank, *row)
        for lang, scored_rows in scored_by_lang.items()
        for rank, row in enumerate(
            sorted(scored_rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))[
                :limit
            ],
            1,
        )
    )


@pytest.fixture(scope="module")
def docs():
    generator = TextGenerator(0)
    fragments = [
        *generator.words(25),
        "New York",
        "new\tyork  city",
        "É é",
        "a\xa0b c",
        "\U0001f552 ～",
    ]
    fragments += [
        "la la la la la la",
        "one two three four five six",
        *".,;:!?\n\x0b\x0c\r",
    ]
    langs = ["xx", "xx", "yy", None, "und", ""]
    random_docs = [
        (
            generator.choice(langs),
            " ".join(generator.choices(fragments, k=generator.randrange(60))),
        )
        for _ in range(400)
    ]
    return (
        random_docs
        + [("xx", "the same line again")] * 200
        + [("zz", text) for _, text in make_edge_case_documents()]
    )


@pytest.mark.parametrize(
    ("fingerprint_bits", "max_words", "direct_buckets"),
    [(32, 5, 5), (3, 4, 999), (32, 2, 999)],
)
def test_counts_are_exact_across_segments_despite_fingerprint_collisions(
    spark, monkeypatch, docs, fingerprint_bits, max_words, direct_buckets
):
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", direct_buckets)
    monkeypatch.setattr(frequent_phrases, "SEGMENT_BYTES", 4096)
    monkeypatch.setattr(frequent_phrases, "PHRASES_PER_TASK", 3000)
    monkeypatch.setattr(frequent_phrases, "FINGERPRINT_BITS", fingerprint_bits)
    expected = Counter(
        (*key, count)
        for key, count in count_ngrams(docs, max_words).items()
        if count >= 6
    )
    assert (
        collect_multiset(
            llm.count_frequent_phrases(create_corpus_df(spark, docs), 6, max_words)
        )
        == expected
    )


def test_only_frequent_phrases_are_materialized_as_text(spark, docs):
    candidates_df = frequent_phrases._count_candidate_phrases(
        frequent_phrases._materialize_segments(create_corpus_df(spark, docs)),
        (1, 2),
        6,
        False,
    )
    actual = {
        (lang, phrase)
        for lang, lines in rows(candidates_df.select("lang", "text"))
        for phrase in lines.split("\n")
    }
    assert actual == {key for key, count in count_ngrams(docs, 2).items() if count >= 6}


@pytest.mark.parametrize(("limit", "percent"), [(2000, 100), (12, 60)])
def test_collocations_match_brute_force(spark, docs, limit, percent):
    result_df = llm.mine_collocations(
        create_corpus_df(spark, docs), 12, limit=limit, subsumed_percent=percent
    ).select(*COLUMNS)
    expected = ranked(count_ngrams(docs, 5), 12, limit, percent)
    assert collect_multiset(result_df) == expected
    assert "same line" not in {row[2] for row in expected}


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    n_words = 10**17 + 3
    phrase_count = 10**15 + 1
    unigram_count = 10**16 + 7
    counts = {
        "": n_words,
        "a b c": phrase_count,
        "a": unigram_count,
        "b c": phrase_count,
        "a b": phrase_count,
        "c": unigram_count + 1,
        "b": unigram_count,
    }
    counts_df = create_df(
        spark,
        "lang string, phrase string, count long",
        [("xx", *entry) for entry in counts.items()],
    )
    assert rows(rank_collocations(counts_df).select(*COLUMNS)) == [
        ("xx", 1, "a b c", phrase_count, unigram_count, phrase_count, n_words, 9999)
    ]


@pytest.mark.parametrize("few", [[], [(None, None)], [("xx", "too rare. too")]])
def test_corpus_without_frequent_phrases_returns_no_rows(spark, few):
    assert rows(llm.mine_collocations(create_corpus_df(spark, few), min_count=2)) == []
