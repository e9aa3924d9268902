"""Turn raw documents into packed training sequences: filter, deduplicate twice, decontaminate and pack.

Each stage consumes the output of the previous one, and all but the last preserve the input columns. Every stage
accepts empty input, null and duplicate ids and extra columns, and processes each text without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow import llm
from itemflow.llm.tables import ensure_min_partitions, read_corpus_table, tokenizer_path
from itemflow.plans.materialize import saved

# Arrow batches default to 64 MB, and the executor and its Python worker each hold several copies of a batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null or empty text is scored as an empty bag of words, and duplicate rows get the same prediction. Nothing is
    dropped if there are no toxic examples. As the first stage, this also lowers the session's Arrow batch size,
    which benefits all stages.
    """
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    examples, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return llm.drop_toxic(docs, llm.train_toxicity_model(examples, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Identical rows count as duplicates, and only one row is kept when several share the lowest id. Documents with
    null or blank text are never treated as duplicates and are always kept.
    """
    return llm.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that still occur more than once, and drop documents left empty as a result.

    Null, empty and short texts are unchanged. Passages shared by duplicate rows count as repeated. If the input has
    an ``n_chars`` column, it is recomputed as the length of the remaining text (null for null text).
    """
    deduped = llm.drop_repeated_passages(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``.

    Null or empty text never matches, and duplicate rows get the same result. An empty benchmark drops nothing.
    """
    return llm.drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token ids and their checksum, to a position in a training sequence.

    Null or empty text yields only the end token, long text is split into chunks, and duplicate rows are all packed.
    Chunks of equal length are ordered by ascending id. Extra columns are dropped.
    """
    chunks = llm.tokenize_into_pieces(docs, tokenizer_path())
    return llm.pack_pieces(chunks.withColumn("ids_crc32", F.crc32("token_ids")))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, ensure_min_partitions(docs), sf_dir), name)
    return docs
