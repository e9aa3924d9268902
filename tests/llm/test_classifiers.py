"""Tests for the toxicity and language classifiers on held-out texts. The insults are made up for the tests."""

import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from itemflow import llm
from itemflow.llm import language_id, subword_model, toxicity
from itemflow.llm.language_id import LanguageIdentifier, byte_windows
from itemflow.llm.subword_model import (
    AVERAGE_SCALE,
    BLANK_SUBWORDS,
    TABLE_BITS,
    SubwordBags,
    ToxicityModel,
)
from itemflow.llm.support.arrays import window_hashes
from itemflow.llm.support.training import softmax
from tests.frames import create_df, get_physical_plan, collect_records, rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOC_SCHEMA,
    SYLLABLES,
    TextGenerator,
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

INSULTS = ["snorkblatt", "quibbleworm", "crättwix"]
LABEL_SCHEMA = "doc_id bigint, toxic int"
# The first two languages use the same letters and differ only in letter order.
LANGUAGES = {
    "ab": ["tak", "sor", "min"],
    "ba": ["kat", "ros", "nim"],
    "gr": ["λα", "μο", "κη"],
}


def generate_toxic_text(generator, length, insults):
    words = generator.words(length)
    for _ in range(1 + length // 40):
        words.insert(generator.randrange(length), generator.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    generator = TextGenerator(2)
    lengths = [generator.randint(20, 300) for _ in range(400)]
    texts = [
        (
            generate_toxic_text(generator, length, INSULTS)
            if i % 8 == 0
            else generator.text(length)
        )
        for i, length in enumerate(lengths)
    ]
    labels = [(i, int(i % 8 == 0)) for i in range(400)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (-1, 0),
        (-5, 0),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), *make_edge_case_documents()])
    )
    return llm.train_toxicity_model(
        docs, with_conflicting_columns(create_df(spark, LABEL_SCHEMA, labels))
    )


def test_toxicity_model_generalizes_to_unseen_texts_and_misspellings(toxicity_model):
    generator = TextGenerator(3)
    for insults in (INSULTS, ["SNORKBLAT!", "quibleworm", "CRÄTTWIXX"]):
        assert (
            toxicity_model.scores(
                pa.array(
                    generate_toxic_text(generator, 120, insults) for _ in range(50)
                )
            ).min()
            >= 0.3
        )
    assert (
        toxicity_model.scores(
            pa.array(generator.text(length) for length in range(200))
        ).max()
        < 0.3
    )


def test_toxic_span_scores_equally_at_start_and_end_of_long_text(toxicity_model):
    clean_text = TextGenerator(4).text(20_000)
    toxic_text = " ".join(INSULTS * 200)
    prefix_score, suffix_score = toxicity_model.scores(
        pa.array([f"{toxic_text} {clean_text}", f"{clean_text} {toxic_text}"])
    )
    assert prefix_score == suffix_score >= 0.3


def test_toxicity_preserves_edge_case_rows_and_input_columns(spark, toxicity_model):
    docs = with_conflicting_columns(
        create_df(
            spark, DOC_SCHEMA, [*make_edge_case_documents(), (1, "you quibbleworm")]
        )
    )
    scored_df = llm.with_toxicity(
        docs.withColumn("toxicity", docs.text), toxicity_model
    )
    assert scored_df.columns == [*docs.columns, "toxicity"]
    assert "Exchange" not in get_physical_plan(scored_df)
    scores = {row["doc_id"]: row["toxicity"] for row in collect_records(scored_df)}
    assert 0 < scores[-1] == scores[-2] == scores[-3] < 0.3 <= scores[1] <= 1
    filtered_df = llm.drop_toxic(docs, toxicity_model)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert rows(filtered_df) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in make_edge_case_documents()
    ]
    assert rows(llm.drop_toxic(docs.limit(0), toxicity_model)) == []


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_model_trained_without_toxic_examples_drops_no_rows(spark, labels):
    docs = create_documents_df(spark, [(1, "snorkblatt"), (2, None)])
    assert (
        llm.drop_toxic(
            docs, llm.train_toxicity_model(docs, create_df(spark, LABEL_SCHEMA, labels))
        ).count()
        == 2
    )


def test_duplicate_toxic_examples_do_not_affect_model(spark):
    generator = TextGenerator(9)
    examples = [(generate_toxic_text(generator, 80, INSULTS), 1) for _ in range(30)] + [
        (generator.text(80), 0) for _ in range(120)
    ]

    def train_and_score(training_examples):
        docs = create_documents_df(
            spark,
            [(doc_id, text) for doc_id, (text, _) in enumerate(training_examples)],
        )
        labels = create_df(
            spark,
            LABEL_SCHEMA,
            [(doc_id, label) for doc_id, (_, label) in enumerate(training_examples)],
        )
        held_out_texts = [
            generate_toxic_text(TextGenerator(10), 80, [insult]) for insult in INSULTS
        ] + [TextGenerator(10).text(80)]
        return llm.train_toxicity_model(docs, labels, max_examples=200).scores(
            pa.array(held_out_texts)
        )

    scores_with_duplicates = train_and_score(examples + examples[:1] * 20_000)
    assert (scores_with_duplicates >= 0.3).tolist() == [True, True, True, False]
    assert scores_with_duplicates == pytest.approx(train_and_score(examples))


def test_max_examples_is_enforced_with_duplicate_doc_ids(spark):
    generator = TextGenerator(11)
    docs = create_documents_df(
        spark,
        [
            (1, generate_toxic_text(generator, 30, INSULTS)),
            *((2, generator.text(30)) for _ in range(500)),
        ],
    )
    with mock.patch.object(toxicity, "_fit", wraps=toxicity._fit) as mock_fit:
        llm.train_toxicity_model(
            docs, create_df(spark, LABEL_SCHEMA, [(1, 1), (2, 0)]), max_examples=50
        )
    assert 25 < mock_fit.call_args.args[0].count() <= 50


@pytest.mark.parametrize(
    ("planted", "syllables", "clean_rate", "toxic_rate"),
    [
        (200, SYLLABLES, 0.03, 0.15),
        (1500, [a + b for a in "bcdfghklmnprstvw" for b in "aeiouy"], 0, 0.03),
    ],
    ids=["five times as frequent", "many rare insults"],
)
def test_toxicity_model_learns_from_weak_or_sparse_features(
    spark, monkeypatch, planted, syllables, clean_rate, toxic_rate
):
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 1 << 20)
    generator = TextGenerator(13)
    toxic_words = [
        "".join(generator.choices(syllables, k=generator.randint(3, 5)))
        for _ in range(planted)
    ]

    def generate_text(is_toxic):
        rate = toxic_rate if is_toxic else clean_rate
        words = generator.words(generator.randint(100, 250))
        return " ".join(
            generator.choice(toxic_words) if generator.random() < rate else word
            for word in words
        )

    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(2400)]
    docs = create_documents_df(
        spark, [(doc_id, generate_text(label)) for doc_id, label in labels]
    )
    model = llm.train_toxicity_model(docs, create_df(spark, LABEL_SCHEMA, labels))
    clean_predictions, toxic_predictions = (
        model.scores(pa.array(generate_text(label) for _ in range(200))) >= 0.3
        for label in (0, 1)
    )
    assert toxic_predictions.mean() >= 0.9 and clean_predictions.mean() <= 0.02
    embedding_indices = SubwordBags.of(
        docs.toArrow()["text"].combine_chunks()[:100]
    ).rows
    assert model.embeddings[embedding_indices].any(axis=1).mean() > 0.95


def test_scores_match_softmax_of_mean_subword_embedding(toxicity_model):
    texts = ["You, SNORKBLATT! ba ba", "a", "crättwixx É quibleworm_de", ""]
    expected = []
    for text in texts:
        words = [
            f"<{word}>"
            for word in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        ]
        word_ngram_sizes = [
            (word, size) for word in words for size in range(3, min(8, len(word)))
        ]
        subwords = words + [
            word[start : start + size]
            for word, size in word_ngram_sizes
            for start in range(len(word) - size + 1)
        ]
        encoded_subwords = (
            np.frombuffer(subword.encode(), np.uint8) for subword in subwords
        )
        embedding_indices = [
            int(window_hashes(data, np.array([0]), len(data))[0]) >> 64 - TABLE_BITS
            for data in encoded_subwords
        ]
        mean_embedding = (
            AVERAGE_SCALE
            * toxicity_model.embeddings[embedding_indices].sum(axis=0)
            / (len(subwords) + BLANK_SUBWORDS)
        )
        expected.append(
            softmax(mean_embedding @ toxicity_model.weights + toxicity_model.bias)[1]
        )
    assert toxicity_model.scores(pa.array(texts)) == pytest.approx(expected, rel=1e-4)
    with mock.patch.object(subword_model, "SUBWORDS_AT_ONCE", 20):
        logits = (
            toxicity_model.averages(SubwordBags.of(pa.array(texts)))
            @ toxicity_model.weights
            + toxicity_model.bias
        )
    assert softmax(logits)[:, 1] == pytest.approx(expected, rel=1e-4)


def test_embedding_and_softmax_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([0, 1, 1])
    model = ToxicityModel(
        *(rng.normal(0, 0.1, shape) for shape in ((1 << TABLE_BITS, 2), (2, 2), 2))
    )
    bags = SubwordBags.of(
        pa.array([TextGenerator(14).text(30), "ba ba snorkblatt", None])
    )

    def compute_loss():
        likelihoods = softmax(model.averages(bags) @ model.weights + model.bias)[
            range(3), labels
        ]
        return (
            -np.log(likelihoods).mean()
            + subword_model.SOFTMAX_DECAY / 2 * np.square(model.weights).sum()
        )

    errors, dense_gradients = model.softmax_gradients(model.averages(bags), labels)
    embedding_indices, sparse_gradients = model.embedding_gradients(bags, errors)
    assert set(embedding_indices) == set(bags.rows)
    layers = model.embeddings, model.weights, model.bias
    for layer, indices, gradient in zip(
        layers, (embedding_indices, ..., ...), (sparse_gradients, *dense_gradients)
    ):
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        layer[indices] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.fixture(scope="module")
def language_model(spark):
    generator = TextGenerator(5)
    examples = [
        (generator.text(generator.randint(3, 90), LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for _ in range(60)
    ]
    examples += [
        (None, "ab"),
        ("12 34", "digits"),
        ("katros", None),
        *examples[:1] * 100,
    ]
    docs = with_conflicting_columns(
        create_df(spark, "text string, lang string", examples)
    )
    return llm.train_language_identifier(docs, steps=150)


def test_distinguishes_languages_by_byte_sequence(language_model):
    generator = TextGenerator(6)
    for lang, syllables in LANGUAGES.items():
        predictions = language_model.identify(
            pa.array(generator.text(length, syllables) for length in range(4, 60))
        )
        assert set(predictions["lang_pred"].to_pylist()) == {lang}


def test_duplicate_texts_do_not_dominate_language_training_sample(spark):
    generator = TextGenerator(12)
    examples = [
        (generator.text(40, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for _ in range(40)
    ]
    docs = create_df(
        spark, "text string, lang string", examples + [("click here", "ab")] * 20_000
    )
    model = llm.train_language_identifier(docs, max_examples=150, steps=150)
    predictions = model.identify(
        pa.array(generator.text(40, syllables) for syllables in LANGUAGES.values())
    )
    assert predictions["lang_pred"].to_pylist() == list(LANGUAGES)


def test_language_prediction_aggregates_all_windows(language_model):
    generator = TextGenerator(7)
    predictions = language_model.identify(
        pa.array(
            [
                generator.text(3000, LANGUAGES["ab"])
                + generator.text(9000, LANGUAGES["ba"])
            ]
        )
    )
    assert predictions["lang_pred"].to_pylist() == ["ba"]
    assert predictions["lang_score"].to_pylist() == pytest.approx([0.75], abs=0.03)


def test_sharded_training_learns_from_single_informative_window(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SHARD_WINDOWS", 150)
    generator = TextGenerator(15)
    padding = "1234567 " * 16
    examples = [
        (generator.text(8, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for _ in range(60)
    ]
    docs = create_df(
        spark,
        "text string, lang string",
        [(padding + text + 12 * padding, lang) for text, lang in examples],
    )
    training_bytes = sum(
        len(window)
        for (window,) in rows(language_id._training_windows(docs, 200).select("window"))
    )
    assert training_bytes == sum(len(text.encode()) for text, _ in rows(docs))
    model = llm.train_language_identifier(docs, steps=400)
    predictions = model.identify(
        pa.array(generator.text(40, syllables) for syllables in LANGUAGES.values())
    )
    assert (
        predictions["lang_pred"].to_pylist() == list(LANGUAGES)
        and min(predictions["lang_score"].to_pylist()) > 0.8
    )


def test_logits_match_reference_convolution_with_max_pooling(language_model):
    text = "λαμο kat ros".encode()
    widths = np.repeat(language_id.FILTER_WIDTHS, language_id.FILTERS_PER_WIDTH)
    embedded = language_model.embeddings[list(text.ljust(140, b"\xff"))]
    pooled = [
        max(
            embedded[start : start + width].ravel()
            @ kernel[: width * embedded.shape[1]]
            for start in range(128)
        )
        for width, kernel in zip(widths, language_model.filters.T)
    ]
    expected = pooled @ language_model.weights + language_model.bias
    assert language_model.logits(byte_windows(pa.array([text]))[0])[0] == pytest.approx(
        expected, abs=1e-4
    )


def test_language_ties_are_broken_alphabetically(language_model):
    zero_weight_model = LanguageIdentifier(
        language_model.languages, *(0 * layer for layer in language_model.layers)
    )
    assert zero_weight_model.identify(pa.array(["λα"]))["lang_pred"].to_pylist() == [
        "ab"
    ]


def test_language_identifier_gradients_match_finite_differences(language_model):
    layer_names = ("embeddings", "filters", "weights", "bias")
    layers = [getattr(language_model, name).astype(float) for name in layer_names]
    model = LanguageIdentifier(language_model.languages, *layers)
    windows = byte_windows(pa.array([TextGenerator(8).text(12), "λαμο kat"]))[0]
    targets = np.array([0, 1])

    def compute_loss():
        return -np.log(softmax(model.logits(windows))[[0, 1], targets]).mean()

    for name, gradient in zip(layer_names, model.gradients(windows, targets)):
        layer = getattr(model, name)
        loss_before = compute_loss()
        perturbation = (
            1e-7 * np.random.default_rng(0).normal(size=layer.shape) * (layer != 0)
        )
        layer += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_texts_without_letters_have_undetermined_language(spark, language_model):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*make_edge_case_documents(), (1, "12 + 3 \U0001f552"), (2, "λα")]
        )
    )
    predictions = collect_records(
        llm.with_language(docs.withColumn("lang_pred", docs.doc_id), language_model)
    )
    assert len(predictions) == len(make_edge_case_documents()) + 2
    for row in predictions:
        if any(character.isalpha() for character in row["text"] or ""):
            assert row["lang_pred"] in LANGUAGES and 1 / 3 <= row["lang_score"] <= 1
        else:
            assert (row["lang_pred"], row["lang_score"]) == ("und", 0)


def test_model_trained_on_empty_input_predicts_undetermined_language(spark):
    empty_df = create_df(spark, "text string, lang string", [])
    model = llm.train_language_identifier(empty_df)
    assert rows(llm.with_language(create_documents_df(spark, [(1, "kat")]), model)) == [
        (1, "kat", "und", 0)
    ]
    assert rows(llm.with_language(empty_df, model)) == []
