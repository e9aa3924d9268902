"""Tests for the built-in corpus reports on the sample tables."""

import hashlib
import os
import zlib
from collections import Counter
from itertools import accumulate, groupby

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from itemflow.llm import queries
from itemflow.llm.tables import tokenizer_path
from itemflow.sources.tables import table_path
from tests.compare import assert_tables_equal
from tests.frames import (
    collect_multiset,
    create_df,
    collect_records,
    rows,
    read_table_rows,
)
from tests.llm.test_archives import (
    HTTP_HEAD,
    build_filedesc_record,
    build_archive_record,
)
from tests.llm.test_near_dedup import brute_force_duplicate_clusters


@pytest.fixture
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.top_collocations, queries.TOP_COLLOCATIONS_SQL),
    ],
    ids=["benchmark_overlap", "repeated_passages", "top_collocations"],
)
def test_reports_match_reference_sql(spark, small_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(table_path(small_dir, name)).create_view(name)
    assert_tables_equal(
        query(spark, small_dir).toArrow(), connection.sql(statement).to_arrow_table()
    )


def test_packed_pieces_match_tokenizer_and_are_contiguous(spark, small_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    for doc in read_table_rows(small_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected[
                doc["doc_id"],
                piece_index,
                2048 * piece_index,
                len(piece),
                zlib.crc32(piece.tobytes()),
            ] += 1
    actual = rows(
        queries.packed_pieces(spark, small_dir).orderBy("sequence_id", "offset")
    )
    assert Counter(row[:5] for row in actual) == expected
    for _, sequence in groupby(actual, lambda row: row[5]):
        lengths, offsets = zip(*((row[3], row[6]) for row in sequence))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= 2048


def test_near_duplicate_classes_match_brute_force(spark, small_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(small_dir, "documents")
    ]
    assert collect_multiset(
        queries.near_duplicate_classes(spark, small_dir)
    ) == brute_force_duplicate_clusters(docs)


def test_embeddings_cluster_only_within_same_label(spark, out_dir):
    vectors = [
        (1, [1, 0], 5),
        (2, [0.94, 0.34], 5),
        (3, [0.77, 0.64], 5),
        (4, [1, 0], 6),
        (5, [1, 0], None),
    ]
    embeddings_df = create_df(
        spark, "vec_id long, embedding array<float>, label int", vectors
    )
    embeddings_df.write.parquet(table_path(out_dir, "embeddings"))
    expected = [
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
        (4, 0, 4, True),
        (5, 0, 5, True),
    ]
    assert collect_multiset(queries.similar_embeddings(spark, out_dir)) == Counter(
        expected
    )


def test_conversations_round_trip(spark, small_dir):
    turns = read_table_rows(small_dir, "conversations")
    expected = Counter()
    for conv_id in {turn["conv_id"] for turn in turns}:
        conv_turns = sorted(
            (turn["turn"], turn["role"], turn["text"] or "")
            for turn in turns
            if turn["conv_id"] == conv_id
        )
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in conv_turns)
        assistant_text = "".join(
            text for _, role, text in conv_turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        ]
        expected[
            conv_id, len(conv_turns), digests[0], len(assistant_text), digests[1]
        ] += 1
    digests_df = queries.conversation_digests(
        spark.read.parquet(table_path(small_dir, "conversations"))
    )
    assert (
        collect_multiset(digests_df.drop("formatted_chars", "n_examples")) == expected
    )


def test_revisit_records_reference_max_id_and_truncated_archive_raises(spark, tmp_path):
    def run_report():
        return queries.archived_page_records(
            spark, str(tmp_path), lambda url: F.right(url, F.lit(1)).cast("long")
        )

    # Synthetic payloads: duplicates at and just below the minimum size for a revisit record, plus an empty one.
    payloads = {
        1: b"x" * 1000,
        3: b"x" * 1000,
        2: b"x" * 1000,
        4: b"y" * 999,
        5: b"y" * 999,
        6: b"",
    }
    pages = [
        build_archive_record(2, f"http://a/{page_id}", HTTP_HEAD + payload)
        for page_id, payload in payloads.items()
    ]
    (tmp_path / "pages.arc").write_bytes(b"".join([build_filedesc_record(2), *pages]))
    assert collect_multiset(run_report()) == Counter(
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *(("revisit", 3) if page_id < 3 else ("response", None)),
        )
        for page_id, payload in payloads.items()
    )
    (tmp_path / "cut.arc").write_bytes(build_filedesc_record(2) + pages[0][:-9])
    with pytest.raises(ValueError, match="cut off"):
        run_report()


def held_out(result_df, num_folds):
    records = collect_records(result_df)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % num_folds == 2)
        for row in records
    )
    return [row for row in records if row["held_out"]]


def test_toxicity_f1_score_on_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    predictions = [
        row
        for row in held_out(queries.toxicity_scores(spark, sample_dir), 4)
        if row["doc_id"] in labels
    ]
    true_positives = sum(
        row["predicted"] and labels[row["doc_id"]] for row in predictions
    )
    assert (
        2
        * true_positives
        / sum(row["predicted"] + labels[row["doc_id"]] for row in predictions)
        >= 0.85
    )


def test_language_detection_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = held_out(queries.document_languages(spark, sample_dir), 4)
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in predictions
    ) >= 0.98 * len(predictions)


def test_model_compresses_held_out_documents_better_than_deflate(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    scored_rows = held_out(queries.text_probabilities(spark, sample_dir), 7)
    deflated = zlib.compress(
        " ".join(texts[row["doc_id"]] for row in scored_rows).lower().encode(), 9
    )
    assert -sum(row["score"] for row in scored_rows) / 0.30103 < 8 * len(deflated)
