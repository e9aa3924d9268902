"""Detect training documents that contain benchmark passages, using phrase search over a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.llm.positional_index import (
    build_index,
    find_phrases,
    indexed_documents,
    extract_terms,
)
from itemflow.llm.support.frames import filter_by_keys, row_key
from itemflow.plans.materialize import saved


def benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return distinct ``(item_id, phrase)`` sliding windows of ``window_size`` terms; a shorter item is one phrase."""
    items = benchmark.select(
        "item_id", extract_terms(F.col("text")).alias("terms")
    ).where(F.size("terms") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("terms") - window_size + 1, F.lit(1))
    )
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice("terms", start, window_size), " ")
    )
    return items.select("item_id", F.explode(phrases).alias("phrase")).distinct()


def find_contamination(
    index: DataFrame, benchmark: DataFrame, window_size: int = 10, slop: int = 0
) -> DataFrame:
    """Search the index for every window of ``window_size`` terms in each benchmark item ``(item_id, text)``.

    Returns one row per indexed document with its ``row`` key, ``doc_id``, ``n_words``, ``hit_words`` (sorted positions
    of the words inside any match), ``item_ids`` (sorted, distinct ids of the matching items) and ``contaminated``.
    A match may contain up to ``slop`` inserted words.

    Items shorter than a window are searched as a single phrase, and items with null or empty text match nothing.
    Items with a null id contribute to ``hit_words`` but not ``item_ids``. Duplicate items count once. Other columns
    are ignored.
    """
    if window_size < 1:
        raise ValueError("a window has at least one word")
    windows = saved(benchmark_windows(benchmark, window_size), "benchmark-windows")
    matches = find_phrases(index, windows, slop)
    doc_keys = ["segment", "document"]

    def collect_per_document(
        df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        values = df.select(*doc_keys, value.alias(output_col))
        return values.groupBy(doc_keys).agg(
            F.sort_array(F.collect_set(output_col)).alias(output_col)
        )

    word_positions = F.explode(
        F.flatten(
            F.zip_with("starts", "ends", lambda start, end: F.sequence(start, end - 1))
        )
    )
    return (
        indexed_documents(index)
        .join(
            collect_per_document(matches, word_positions, "hit_words"), doc_keys, "left"
        )
        .join(
            collect_per_document(
                matches.join(windows, "phrase"), F.col("item_id"), "item_ids"
            ),
            doc_keys,
            "left",
        )
        .select(
            "row",
            "doc_id",
            "n_words",
            *(
                F.coalesce(col_name, F.array()).alias(col_name)
                for col_name in ("hit_words", "item_ids")
            ),
            F.col("hit_words").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    contamination = find_contamination(build_index(docs), benchmark, window_size, slop)
    return filter_by_keys(
        docs,
        row_key(docs, "doc_id", "text"),
        contamination.where("contaminated").select("row"),
        "left_anti",
    )
