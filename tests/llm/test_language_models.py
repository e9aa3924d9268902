"""Tests for the unigram and context-mixing language models, using pure Python reference implementations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from itemflow import llm
from itemflow.llm import bit_mixer, match_predictor
from itemflow.llm.bit_mixer import (
    END,
    MAX_ORDER,
    ByteStream,
    Mixer,
    get_counter_indices,
)
from itemflow.llm.support.arrays import GOLDEN_RATIO_64, eight_byte_view
from tests.frames import collect_records, rows
from tests.llm.corpora import (
    LOWER_ASCII,
    TextGenerator,
    create_documents_df,
    make_edge_case_documents,
    split_words,
    with_conflicting_columns,
)

TRAINING_DOCS = [(seed, TextGenerator(seed).text(80)) for seed in range(200)] + [
    (None, None)
]


def tokens(text):
    return [*split_words((text or "").translate(LOWER_ASCII)), None]


@pytest.fixture(scope="module")
def model(spark):
    return llm.train_context_mixing_model(
        with_conflicting_columns(create_documents_df(spark, TRAINING_DOCS))
    )


def compute_code_lengths(model, *texts, mixer=None):
    return (mixer or model.mixer).code_lengths(
        model.counts.value, ByteStream.of(pa.array(texts, pa.string()))
    )


@pytest.mark.parametrize(
    ("training", "broadcast"),
    [(TRAINING_DOCS, 0), (TRAINING_DOCS, 100), (TRAINING_DOCS, 10**6), ([], 100)],
)
def test_unigram_scores_match_reference_for_any_broadcast_limit(
    spark, training, broadcast
):
    counts = Counter(token for _, text in training for token in tokens(text))
    docs = [
        *TRAINING_DOCS[:20],
        (300, TRAINING_DOCS[0][1].upper()),
        *make_edge_case_documents(),
    ]
    unigram_model = llm.train_unigram_model(create_documents_df(spark, training))
    assert (unigram_model.tokens, unigram_model.distinct) == (
        counts.total(),
        len(counts),
    )
    docs_df = with_conflicting_columns(create_documents_df(spark, docs))
    actual, expected = (
        rows(llm.unigram_scores(docs_df, unigram_model, max_broadcast_words=broadcast)),
        [],
    )
    for doc_id, text in docs:
        token_counts, denominator = [
            counts[token] for token in tokens(text)
        ], counts.total() + len(counts) + 1
        score = math.fsum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), score)
        )
    actual, expected = (
        sorted(scores, key=lambda row: (repr(row[:3]), row[3]))
        for scores in (actual, expected)
    )
    assert actual == [(*row[:3], pytest.approx(row[3], rel=1e-10)) for row in expected]


@pytest.mark.parametrize("length", [0, 3, 300])
def test_next_byte_probabilities_sum_to_one(model, length):
    prefix = bytes([END] * MAX_ORDER) + TextGenerator(900).text(99).encode()[:length]
    view = eight_byte_view(
        np.frombuffer(b"".join(prefix + bytes([byte]) for byte in range(256)), np.uint8)
    )
    stream = ByteStream(
        view,
        np.append(np.arange(256) * (len(prefix) + 1), 0),
        np.array([length + 1] * 256 + [length]),
    )
    *extended_bits, prefix_bits = model.mixer.code_lengths(model.counts.value, stream)
    assert np.exp2(prefix_bits - np.array(extended_bits)).sum() == pytest.approx(
        1, abs=1e-3
    )


def test_in_domain_text_compresses_well_and_trained_mixer_beats_untrained(model):
    generator = TextGenerator(901)
    text = generator.text(300)
    in_domain_bpb, shuffled_bpb = compute_code_lengths(
        model, text, "".join(generator.sample(text, len(text)))
    ) / len(text.encode())
    assert in_domain_bpb < 2.4 and shuffled_bpb > 5
    assert compute_code_lengths(model, text) < compute_code_lengths(
        model, text, mixer=Mixer.untrained()
    )


def test_weights_adapt_online_to_out_of_domain_text(model, monkeypatch):
    out_of_domain_text = TextGenerator(902).text(600, ["ab", "ed", "if", "og", "uh"])
    adaptive_bits = compute_code_lengths(model, out_of_domain_text)
    monkeypatch.setattr(bit_mixer, "READING_RATE", 0)
    assert adaptive_bits < 0.9 * compute_code_lengths(model, out_of_domain_text)


def normalize_and_encode(text):
    return " ".join(split_words((text or "").translate(LOWER_ASCII))).encode() + bytes(
        [END]
    )


def extract_context_continuations(data):
    """Map each hash-selected anchor position to its (context, continuation) pair."""
    hashes = {
        pos: int.from_bytes(data[pos - 8 : pos], "little")
        * int(GOLDEN_RATIO_64)
        % 2**64
        for pos in range(8, len(data))
    }
    candidates = {pos for pos, value in hashes.items() if value < 2**57}
    anchors = [
        pos
        for pos in sorted(candidates)
        if pos >= 24 and candidates.isdisjoint(range(pos - 16, pos))
    ]
    return {
        pos: (data[pos - 24 : pos], data[pos:end][:1024])
        for pos, end in zip(anchors, [*anchors[1:], None])
    }


def find_repeated_continuations(texts):
    pair_counts = Counter(
        pair
        for text in texts
        for pair in extract_context_continuations(normalize_and_encode(text)).values()
    )
    return {
        context: continuation
        for count, (context, continuation) in sorted(
            zip(pair_counts.values(), pair_counts)
        )
        if count > 1
    }


def compute_reference_code_length(model, text, continuations=None):
    """Compute a text's code length bit by bit, tracking previously seen contexts in a dictionary."""
    data = normalize_and_encode(text)
    mixer = model.mixer
    anchors = extract_context_continuations(data) if continuations else {}
    corpus_match = b""
    corpus_match_length = 0
    counts = (model.counts.value.astype(np.uint32) << 16).view(np.float32)
    gains = np.ones(7)
    gradient = np.zeros(7)
    last_positions = {}
    local_match_length = 0
    total_bits = 0
    for pos, byte in enumerate(data):
        ngram = int.from_bytes(
            (bytes([END] * MAX_ORDER) + data)[pos : pos + MAX_ORDER + 1], "little"
        )
        match_pos = last_positions.get(
            context := data[pos - 12 : pos] if pos >= 12 else pos
        )
        prediction = (
            data[match_pos]
            if match_pos is not None and pos - match_pos <= match_predictor.WINDOW_BYTES
            else None
        )
        if pos in anchors:
            corpus_match = continuations.get(anchors[pos][0], b"")
            corpus_match_length = 12
        local_prediction = prediction
        confidence = min(local_match_length, 127)
        if corpus_match and (
            prediction is None or min(corpus_match_length, 127) > confidence
        ):
            prediction = corpus_match[0]
            confidence = min(corpus_match_length, 127)
        for bit, counter_indices in enumerate(
            get_counter_indices(np.array([ngram], np.uint64), len(counts))[0]
        ):
            bit_counts = counts[counter_indices]
            opposite_counts = counts[counter_indices ^ 1]
            weight_index = 8 * bit + min(
                int(bit_counts[-1] + opposite_counts[-1]).bit_length(), 7
            )
            weighted_logits = mixer.weights[weight_index] * np.log(
                (bit_counts + 0.05) / (opposite_counts + 0.05)
            )
            correction = (
                np.sign(sum(weighted_logits))
                * mixer.corrections[
                    12 * weight_index + min(int(abs(sum(weighted_logits))), 11)
                ]
            )
            match_sign = (
                0
                if prediction is None or (prediction ^ byte) >> 8 - bit
                else -1 if (prediction ^ byte) >> 7 - bit else 1
            )
            inputs = np.array(
                [
                    *weighted_logits,
                    correction,
                    match_sign * math.log(1 + (confidence + 1) ** 2 / 8),
                ]
            )
            probability = 1 / (1 + math.exp(-inputs @ gains))
            total_bits = total_bits - math.log2(probability)
            gradient = gradient + (1 - probability) * inputs
        last_positions[context], local_match_length = pos, (
            local_match_length + 1 if local_prediction == byte else 0
        )
        corpus_match = corpus_match[1:] if corpus_match[:1] == bytes([byte]) else b""
        corpus_match_length = corpus_match_length + 1
        if (pos + 1) % bit_mixer.STRIDE == 0:
            gains = gains + (bit_mixer.READING_RATE * gradient).clip(-0.1, 0.1)
            gradient = np.zeros(7)
    return total_bits


@pytest.mark.parametrize("window", [match_predictor.WINDOW_BYTES, 170])
def test_code_lengths_match_reference(model, monkeypatch, window):
    monkeypatch.setattr(match_predictor, "WINDOW_BYTES", window)
    generator = TextGenerator(904)
    line = generator.text(9)
    passage = generator.text(40)
    texts = [
        "",
        "Ba",
        f"{line}\n" * 9,
        f"{passage} {generator.edited(passage, 3)} {line}",
        line,
        "a" * 300,
    ]
    assert compute_code_lengths(model, *texts) == pytest.approx(
        [compute_reference_code_length(model, text) for text in texts], rel=1e-4
    )


def test_repeated_corpus_passages_compress_well_and_match_reference(spark):
    generator = TextGenerator(906)
    seen_twice = generator.text(400)
    seen_thrice = generator.text(200)
    seen_once = generator.text(400)
    variant = generator.edited(seen_thrice, 8)
    uppercased = seen_twice.encode().upper().decode()
    corpus = [text for _, text in TRAINING_DOCS] + [
        seen_twice,
        uppercased,
        seen_once,
        *[seen_thrice] * 3,
        *[variant] * 2,
    ]
    model = llm.train_context_mixing_model(
        create_documents_df(spark, list(enumerate(corpus)))
    )
    texts = [
        seen_twice,
        seen_once,
        variant,
        f" {generator.text(30)} \t\n{seen_thrice} {seen_thrice}\n",
        seen_thrice[:500],
        None,
    ]
    scored_df = llm.with_code_length(
        create_documents_df(spark, [(7, text) for text in texts * 2]), model
    )
    actual = rows(scored_df.select("text", "bits"))
    continuations = find_repeated_continuations(corpus)
    expected = {
        text: compute_reference_code_length(model, text, continuations)
        for text in texts
    }
    assert Counter(text for text, _ in actual) == Counter(texts * 2)
    assert actual == [
        (text, pytest.approx(expected[text], rel=1e-4)) for text, _ in actual
    ]
    baseline = llm.with_code_length(
        create_documents_df(spark, [(1, seen_twice), (2, seen_once)]),
        model,
        long_contexts=False,
    )
    baseline = dict(rows(baseline.select("text", "bits")))
    assert expected[seen_twice] < baseline[seen_twice] / 4 and expected[
        seen_once
    ] == pytest.approx(baseline[seen_once], rel=1e-4)


def test_count_table_matches_corpus_counts_and_scales_with_corpus_size(spark, model):
    stream = ByteStream.of(pa.array(text for _, text in TRAINING_DOCS))
    counts = model.counts.value
    positions = np.concatenate(
        [
            start + np.arange(length)
            for start, length in zip(stream.starts, stream.lengths)
        ]
    )
    expected = np.bincount(
        get_counter_indices(stream.grams(positions), len(counts)).ravel(),
        minlength=len(counts),
    )
    assert (counts == bit_mixer.short_counts(expected)).all()
    assert counts.reshape(-1, 2).any(axis=1).mean() < 1 / 8
    assert len(
        llm.train_context_mixing_model(
            create_documents_df(spark, TRAINING_DOCS[:5])
        ).counts.value
    ) < len(counts)


def test_repeated_text_compresses_much_better_than_novel_text(model):
    generator = TextGenerator(905)
    repeated_text = f"{generator.text(12)}\n" * 500
    novel_text = generator.text(6000)
    assert (
        compute_code_lengths(model, repeated_text) / len(repeated_text)
        < compute_code_lengths(model, novel_text) / len(novel_text) / 20
    )
    assert compute_code_lengths(
        model, f"{novel_text} {novel_text}"
    ) < 1.2 * compute_code_lengths(model, novel_text)


def test_scores_are_independent_of_batching_and_partitioning(spark, model, monkeypatch):
    texts = [TextGenerator(903).text(length) for length in (0, 5, 700, 40)]
    batched_bits = compute_code_lengths(model, *texts)
    monkeypatch.setattr(bit_mixer, "STRIDES_AT_ONCE", 3)
    retrained_model = llm.train_context_mixing_model(
        create_documents_df(spark, TRAINING_DOCS[::-1]).coalesce(1)
    )
    assert [
        compute_code_lengths(retrained_model, text)[0] for text in texts
    ] == pytest.approx(batched_bits, rel=1e-9)


def test_multi_batch_scores_match_individual_scores(model):
    texts = [
        TextGenerator(seed).text(seed * 7 % 90)
        for seed in range(2 * bit_mixer.TEXTS_AT_ONCE + 5)
    ]
    assert compute_code_lengths(model, *texts) == pytest.approx(
        [compute_code_lengths(model, text)[0] for text in texts], rel=1e-9
    )


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*make_edge_case_documents(), (1, "BA\n\nDe "), (2, "ba de")]
        )
    )
    actual = collect_records(
        llm.with_code_length(docs_df.withColumn("bits", docs_df.text), model)
    )
    assert len(actual) == len(make_edge_case_documents()) + 2
    for row in actual:
        assert row["n_bytes"] == len(" ".join(split_words(row["text"])).encode()) + 1
        assert (
            0 < row["bits"] == pytest.approx(-row["log10_probability"] / math.log10(2))
        )
    bits_by_id = {row["doc_id"]: row["bits"] for row in actual}
    assert (
        bits_by_id[-1] == bits_by_id[-2] == bits_by_id[-3]
        and bits_by_id[1] == bits_by_id[2]
    )


def test_model_trained_on_empty_corpus_uses_eight_bits_per_byte(spark):
    empty_model = llm.train_context_mixing_model(create_documents_df(spark, []))
    assert compute_code_lengths(empty_model, "abc", None) == pytest.approx([32, 8])
    assert rows(llm.with_code_length(create_documents_df(spark, []), empty_model)) == []
