"""Read corpus tables from a data directory and locate the matching tokenizer."""

import os

from pyspark.sql import DataFrame, SparkSession

from itemflow.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``conversations`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


def ensure_min_partitions(docs_df: DataFrame) -> DataFrame:
    """Repartition documents if there are fewer partitions than cores. Larger corpora are not shuffled."""
    num_cores = docs_df.sparkSession.sparkContext.defaultParallelism
    return (
        docs_df.repartition(num_cores, "doc_id")
        if docs_df.rdd.getNumPartitions() < num_cores
        else docs_df
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` with enough partitions for expensive per-row processing."""
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
