"""Tests for Hilbert curve sharding: curve properties, shard invariants and data skipping."""

import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise, product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from itemflow import llm
from itemflow.llm.queries import document_shards
from itemflow.llm.sharding import with_hilbert_index
from tests.frames import (
    collect_multiset,
    create_df,
    collect_records,
    rows,
    read_table_rows,
    written_plans,
)
from tests.llm.corpora import (
    TextGenerator,
    make_edge_case_documents,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string, quality double"


def generate_skewed_corpus(size):
    """Generate a corpus where one source has about a third of the rows, a third of which are identical."""
    generator = TextGenerator(0)
    sources = ["hot"] * 5 + [f"site{i}" for i in range(15)]
    docs = [
        (
            doc_id,
            generator.text(generator.randint(1, 40)),
            generator.choice(sources),
            generator.random(),
        )
        for doc_id in range(size)
    ]
    return docs + [(7, "a copy", "hot", 0.5)] * (size // 8)


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in collect_records(sharded_df.orderBy("shard", "slot")):
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    curve_indices = [
        row["curve_index"] for shard_rows in shards.values() for row in shard_rows
    ]
    assert curve_indices == sorted(curve_indices)
    return shards


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_is_bijective_with_unit_steps_and_contiguous_blocks(
    spark, dimensions, bits
):
    axes = [f"x{i}" for i in range(dimensions)]
    cells = product(range(1 << bits), repeat=dimensions)
    grid_df = create_df(
        spark, ", ".join(f"{axis} int" for axis in axes), cells
    ).withColumn("cell", F.array(*axes))
    path, indices = zip(*rows(with_hilbert_index(grid_df, axes, bits).orderBy("curve")))
    assert list(indices) == list(range(1 << bits * dimensions))
    assert all(sum(abs(a - b) for a, b in zip(*step)) == 1 for step in pairwise(path))
    for level in range(bits):
        blocks = {
            (index >> level * dimensions, *(x >> level for x in cell))
            for cell, index in zip(path, indices)
        }
        assert len(blocks) == len(path) >> level * dimensions


def test_values_are_quantized_by_exact_midrank(spark, many_partitions):
    docs = [*generate_skewed_corpus(400), (900, "no value", None, None)]
    values = sorted(doc[3] for doc in docs[:-1])
    for row in collect_records(
        llm.assign_shards(create_df(spark, SCHEMA, docs), ["quality"], 2, bits=5)
    ):
        value = row["quality"]
        rank = (
            0 if value is None else 1 + values.index(value) + values.count(value) // 2
        )
        assert row["curve_index"] == rank * 32 // len(docs)


@pytest.mark.parametrize("shards", [1, 7, 2000])
def test_assigns_unique_slots_in_balanced_shards_without_python_udfs(
    spark, many_partitions, shards
):
    edge_cases = [
        (*doc, None, float("nan") if doc[0] == -1 else None)
        for doc in make_edge_case_documents()
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, SCHEMA, generate_skewed_corpus(800) + edge_cases)
    ).withColumn("shard", F.lit("old"))
    with written_plans() as plans:
        sharded_df = llm.assign_shards(
            docs_df, ["source", "quality", F.length("text")], shards
        )
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    output_rows, input_rows = (
        sorted(map(repr, rows(df.drop("curve_index", "shard", "slot"))))
        for df in (sharded_df, docs_df)
    )
    assert output_rows == input_rows
    sizes = [
        len(shard_rows)
        for shard_rows in map(group_by_shard(sharded_df).__getitem__, range(shards))
    ]
    assert sum(sizes) == docs_df.count() and max(sizes) - min(sizes) <= 1


def test_weighted_shards_are_balanced_within_max_row_weight(spark, many_partitions):
    docs = [*generate_skewed_corpus(800), (None, None, None, None)]
    sharded_df = llm.assign_shards(
        create_df(spark, SCHEMA, docs),
        ["source", F.length("text")],
        6,
        F.octet_length("text"),
    )
    sizes = [
        [len((row["text"] or "-").encode()) for row in shard_rows]
        for shard_rows in group_by_shard(sharded_df).values()
    ]
    assert len(sizes) == 6
    assert all(
        abs(sum(shard) - sum(map(sum, sizes)) / 6) <= max(map(max, sizes))
        for shard in sizes
    )


def test_filter_on_either_dimension_skips_most_files(spark, out_dir):
    docs_df = create_df(spark, SCHEMA, generate_skewed_corpus(5000))
    dimensions = ["source", "quality"]
    files = collect_records(
        llm.write_shards(
            llm.assign_shards(docs_df, dimensions, 8),
            out_dir,
            dimensions,
            rows_per_file=88,
        )
    )
    assert len(files) >= 64 and sum(file["n_rows"] for file in files) == docs_df.count()
    assert collect_multiset(
        spark.read.parquet(out_dir).select(*docs_df.columns)
    ) == collect_multiset(docs_df)
    for column, value in [
        ("source", "site12"),
        ("source", "site7"),
        ("quality", 0.2),
        ("quality", 0.9),
    ]:
        assert (
            0
            < sum(file[column]["min"] <= value <= file[column]["max"] for file in files)
            <= len(files) / 4
        )


def test_range_query_returns_matching_rows_without_opening_pruned_files(spark, out_dir):
    docs = [
        *generate_skewed_corpus(2000),
        (None, None, None, None),
        (1, "", "site3", float("nan")),
    ]
    dimensions = ["source", "quality"]
    sharded_df = llm.assign_shards(create_df(spark, SCHEMA, docs), dimensions, 4)
    files = collect_records(
        llm.write_shards(sharded_df, out_dir, dimensions, rows_per_file=80)
    )
    assert llm.read_shards(spark, out_dir, {"quality": (None, None)}).count() == len(
        docs
    )
    out_of_range_files = [
        file
        for file in files
        if file["source"]["max"] < "site3" or file["quality"]["min"] > 0.3
    ]
    assert len(out_of_range_files) > len(files) / 2
    for file in out_of_range_files:
        # Corrupt the file so that any attempt to read it fails.
        Path(
            out_dir, f"shard={file['shard']}", Path(file["file_path"]).name
        ).write_bytes(b"spoilt")
    filtered_df = llm.read_shards(
        spark, out_dir, {"source": ("site3", None), "quality": (0.1, 0.3)}
    )
    assert (
        collect_multiset(filtered_df)
        == collect_multiset(
            sharded_df.where("source >= 'site3' AND quality BETWEEN 0.1 AND 0.3")
        )
        != Counter()
    )
    assert rows(llm.read_shards(spark, out_dir, {"source": ("zz", "zz")})) == []


def test_timestamp_order_is_preserved_across_dst_fall_back(spark):
    docs = [
        (doc_id, "", datetime(2024, 11, 3, 4) + timedelta(minutes=15 * doc_id))
        for doc_id in range(16)
    ]
    docs_df = create_df(spark, "doc_id bigint, text string, seen timestamp_ntz", docs)
    for timestamp_col in (
        F.col("seen"),
        F.timestamp_seconds(1_730_606_400 + 900 * F.col("doc_id")),
    ):
        sharded_df = llm.assign_shards(docs_df, [timestamp_col], 4, bits=4)
        assert all(
            doc_id == index
            for doc_id, index in rows(sharded_df.select("doc_id", "curve_index"))
        )


@pytest.mark.parametrize("weight", [None, 1])
def test_empty_corpus_produces_no_shards(spark, out_dir, weight):
    sharded_df = llm.assign_shards(
        create_df(spark, SCHEMA, []), ["source", "quality"], 3, weight and F.lit(weight)
    )
    assert (
        rows(sharded_df)
        == rows(llm.write_shards(sharded_df, out_dir, ["source"]))
        == []
    )
    assert (
        llm.read_shards(spark, out_dir, {"source": ("a", "b")}).dtypes
        == sharded_df.dtypes
    )


def test_shard_report_lists_each_document_with_size_and_checksum(spark, sample_dir):
    report_df = document_shards(spark, sample_dir)
    docs = read_table_rows(sample_dir, "documents")
    encoded_texts = {row["doc_id"]: row["text"].encode() for row in docs}
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded_texts.items()
    )
    assert (
        collect_multiset(
            report_df.select("doc_id", "size", "text_crc32", "law", "grown_shard")
        )
        == expected
    )
    assert {
        shard: len(shard_rows)
        for shard, shard_rows in group_by_shard(report_df).items()
    } == dict.fromkeys(range(8), 125)
