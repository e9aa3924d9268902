"""Rank collocations by the ratio of a phrase's observed count to the count expected if its parts were independent.

Every subphrase of a frequent phrase is also frequent, so scoring only needs self-joins on the frequent phrase table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.llm.frequent_phrases import EMPTY_PHRASE, count_frequent_phrases
from itemflow.llm.support.frames import broadcast_if_small
from itemflow.plans.materialize import saved

SCORE_SCALE = 1000
MERGE_FAN_IN = 256


def _exact(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(19)")


def _drop_subsumed(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates contained in a longer phrase that has at least ``percent`` percent of their count.

    Checking one-word extensions is enough, because no longer containing phrase can be more frequent.
    """
    words = F.col("words")
    subphrases = F.array(
        *(
            F.array_join(F.slice(words, start, F.size(words) - 1), " ")
            for start in (1, 2)
        )
    )
    extension_counts = candidates.where(F.size(words) > 2).select(
        "lang", F.explode(subphrases).alias("phrase"), "count"
    )
    extension_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer")
    )
    not_subsumed = F.col("longer").isNull() | (
        100 * _exact("longer") < percent * _exact("count")
    )
    return (
        candidates.join(extension_counts, ["lang", "phrase"], "left")
        .where(not_subsumed)
        .drop("longer")
    )


def _get_split_counts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return one row per candidate and split point (``cut``), with its parts' ``left_count`` and ``right_count``."""
    words, split_point = F.col("words"), F.col("cut")
    slices = F.slice(words, 1, split_point), F.slice(
        words, split_point + 1, F.size(words)
    )
    parts = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    ).select(
        "lang",
        "phrase",
        "count",
        "cut",
        F.posexplode(
            F.array(*(F.array_join(word_slice, " ") for word_slice in slices))
        ).alias("side", "part"),
    )
    # Materialize first: common words skew the join, and AQE only handles skew when both sides are plain shuffles.
    part_counts = saved(parts, "phrase-parts").join(
        counts.toDF("lang", "part", "part_count"), ["lang", "part"]
    )
    agg_exprs = F.min_by("part_count", "side").alias("left_count"), F.max_by(
        "part_count", "side"
    ).alias("right_count")
    return part_counts.groupBy("lang", "phrase", "count", "cut").agg(*agg_exprs)


def _top_k_per_language(scored: DataFrame, limit: int) -> DataFrame:
    """Keep the top ``limit`` phrases per language, merging per-bucket results so no task sorts a whole language."""
    sort_cols = F.desc("score"), F.desc("count"), "phrase"
    num_buckets = (
        int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")) * MERGE_FAN_IN
    )
    while num_buckets > 1:
        num_buckets = -(-num_buckets // MERGE_FAN_IN)
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        ).orderBy(*sort_cols)
        scored = scored.withColumn(
            "rank", F.row_number().over(window).cast("long")
        ).where(F.col("rank") <= limit)
    return scored


def rank_collocations(
    counts: DataFrame, limit: int = 2000, subsumed_percent: int = 100
) -> DataFrame:
    """Return each language's top collocations from the ``(lang, phrase, count)`` rows of ``count_frequent_phrases``."""
    candidates = counts.withColumn("words", F.split("phrase", " ")).where(
        F.size("words") > 1
    )
    totals = counts.where(F.col("phrase") == EMPTY_PHRASE).select(
        "lang", F.col("count").alias("n_words")
    )
    split_counts = _get_split_counts(
        _drop_subsumed(candidates, subsumed_percent), counts
    )
    observed = SCORE_SCALE * _exact("count") * _exact("n_words")
    expected = _exact("left_count") * _exact("right_count")
    score = F.call_function("div", observed, expected).alias("score")
    scored = (
        split_counts.join(broadcast_if_small(totals, totals.count()), "lang")
        .groupBy("lang", "phrase", "count", "n_words")
        .agg(
            F.min(F.struct(score, "cut", "left_count", "right_count")).alias("weakest")
        )
        .select("lang", "phrase", "count", "n_words", "weakest.*")
    )
    return _top_k_per_language(scored, limit)


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    limit: int = 2000,
    subsumed_percent: int = 100,
) -> DataFrame:
    """Return the ``limit`` highest-scoring frequent phrases of two or more words for each ``lang``.

    Splitting a ``phrase`` after ``cut`` words scores ``floor(1000 * count * n_words / (left_count * right_count))``
    in exact arithmetic, where ``n_words`` is the language's total word count. The phrase's ``score`` is the minimum
    over its splits, with ties going to the earliest split. A phrase is dropped if a longer frequent phrase contains
    it and has at least ``subsumed_percent`` percent of its count. ``rank`` starts at 1 and orders by score descending,
    count descending, then the bytes of the phrase.

    Tokenization, nulls, long texts and duplicate rows are handled as in ``count_frequent_phrases``. The result is
    empty if the corpus is empty or has no frequent phrases.
    """
    return rank_collocations(
        count_frequent_phrases(docs, min_count, max_words), limit, subsumed_percent
    )
