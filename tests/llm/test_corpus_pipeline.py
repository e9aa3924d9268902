"""Tests for the corpus pipeline on a synthetic corpus with a case for each stage. The insult is made up for the tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from itemflow.plans.materialize import saved
from itemflow.sources.tables import table_path
from tests.frames import collect_multiset, create_df, collect_records, rows
from tests.llm.corpora import (
    TextGenerator,
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

TOXIC_IDS = range(100, 115)
EXACT_COPY, NEAR_COPY, FIRST_QUOTE, SECOND_QUOTE, ONLY_A_QUOTE, LEAK = range(200, 206)


def write_corpus_tables(spark, data_dir, docs, labels, benchmark_items):
    metadata_columns = {
        "lang": F.lit("xx"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    create_documents_df(spark, docs).withColumns(metadata_columns).write.parquet(
        table_path(data_dir, "documents")
    )
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        table_path(data_dir, "labels")
    )
    create_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        table_path(data_dir, "benchmark")
    )


def test_each_stage_drops_only_expected_documents(spark, out_dir):
    generator = TextGenerator(0)
    quote = generator.text(55)
    question = generator.text(20)
    unique_text = generator.text(90)
    texts = {doc_id: generator.text(100) for doc_id in range(60)}
    texts |= {
        doc_id: f"{generator.text(50)} snorkblatt {generator.text(50)} snorkblatt"
        for doc_id in TOXIC_IDS
    }
    labels = [(doc_id, int(doc_id in TOXIC_IDS)) for doc_id in texts]
    texts |= {
        EXACT_COPY: texts[0],
        NEAR_COPY: generator.edited(texts[1], 1),
        LEAK: f"{generator.text(80)} {question}",
    }
    texts |= {
        FIRST_QUOTE: f"{unique_text}\n{quote}",
        SECOND_QUOTE: f"{quote} {generator.text(90)}",
        ONLY_A_QUOTE: quote,
    }
    write_corpus_tables(
        spark,
        out_dir,
        [*texts.items(), *make_edge_case_documents()],
        labels,
        [(1, question)],
    )

    docs = with_conflicting_columns(
        spark.read.parquet(table_path(out_dir, "documents"))
    )
    dropped_ids_by_stage = [
        TOXIC_IDS,
        [EXACT_COPY, NEAR_COPY, -5, -5, -5],
        [ONLY_A_QUOTE],
        [LEAK],
    ]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output_df = saved(stage(spark, docs, out_dir), name)
        assert output_df.dtypes == docs.dtypes
        assert collect_multiset(output_df.select("doc_id")) + Counter(
            zip(dropped_ids)
        ) == collect_multiset(docs.select("doc_id")), name
        docs = output_df

    remaining_by_id = {row["doc_id"]: row for row in collect_records(docs)}
    assert all(remaining_by_id[doc_id]["text"] == texts[doc_id] for doc_id in range(60))
    assert (
        remaining_by_id[FIRST_QUOTE]["text"],
        remaining_by_id[FIRST_QUOTE]["n_chars"],
    ) == (unique_text, len(unique_text))
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, out_dir)
    assert collect_multiset(
        pieces_df.where("piece = 0").select("doc_id")
    ) == collect_multiset(docs.select("doc_id"))


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_pipeline_handles_empty_corpus_and_null_text(spark, out_dir, docs):
    write_corpus_tables(spark, out_dir, docs, [], [])
    assert rows(corpus_pipeline.run(spark, out_dir).select("doc_id", "length")) == [
        (1, 1)
    ] * len(docs)
