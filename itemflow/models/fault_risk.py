"""Estimate the probability that an item is reported faulty, using logistic regression.

Features come from the words in an item's name, which identify its type and model, and the directories
in its image URL, which identify its site and camera. Images are never fetched.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemflow.functions.clock import clock
from itemflow.functions.status import FAULT, UNDETERMINED, VERDICTS, status_class
from itemflow.plans.keyed_log import KeyedLog
from itemflow.plans.materialize import saved
from itemflow.plans.measures import lag_columns
from itemflow.plans.positions import with_position
from itemflow.reports.timeline import EVENT_TIME_ORDER

# Each word is hashed to several features, so words that collide on one are still distinguished by the others. The
# feature count scales with the vocabulary up to a cap, beyond which collisions increase but no word is dropped.
HASHES_PER_WORD = 3
WEIGHTS_PER_HASH = 8
MAX_WEIGHTS = 2**22
# Precision of the Gaussian prior on each weight (L2 regularization); limits the influence of rare words.
PRIOR_PRECISION = 10.0 * HASHES_PER_WORD
# Rankings are stable after this many iterations, and each extra one costs a pass over the training data.
MAX_STEPS = 20
PROBABILITY_DIGITS = 6

_NUMERIC_HISTORY_FEATURES = ("fault_evidence", "other_evidence")


def _description_tokens(*extra_tokens: Column) -> Column:
    def add_prefix(prefix: str, parts: Column) -> Column:
        return F.transform(parts, lambda part: F.concat(F.lit(prefix), part))

    words = F.regexp_extract_all(
        F.lower(F.coalesce("name", F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    # The last URL segment is the file name, which does not generalize to other items.
    url_segments = F.split(F.coalesce("image", F.lit("")), "/")
    directories = F.slice(url_segments, 1, F.size(url_segments) - 1)
    tokens = F.array_distinct(
        F.concat(
            add_prefix("name:", words),
            add_prefix("image:", directories),
            F.array(*extra_tokens),
        )
    )
    salts = F.lit([str(salt) for salt in range(HASHES_PER_WORD)])
    return F.flatten(
        F.transform(
            tokens, lambda token: F.transform(salts, lambda salt: F.concat(salt, token))
        )
    )


def _with_fault_probability(
    train_df: DataFrame, predict_df: DataFrame, numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Fit ``is_fault`` on ``description`` and ``numeric_cols``, then score ``predict_df`` (0.5 if a class is missing)."""
    example_count, fault_count = train_df.agg(
        F.count("*"), F.count_if("is_fault")
    ).first()
    if fault_count in (0, example_count):
        return predict_df.withColumn("fault_chance", F.lit(0.5))

    (vocab_size,) = (
        train_df.select(F.explode("description").alias("word"))
        .agg(F.approx_count_distinct("word"))
        .first()
    )
    num_features = min(max(WEIGHTS_PER_HASH * vocab_size, 1024), MAX_WEIGHTS)
    hashing_tf = HashingTF(
        inputCol="description", outputCol="words", numFeatures=num_features
    )
    feature_pipeline = PipelineModel(
        [
            hashing_tf,
            VectorAssembler(inputCols=["words", *numeric_cols], outputCol="features"),
        ]
    )
    regression = LogisticRegression(
        regParam=PRIOR_PRECISION / example_count,
        standardization=False,
        maxIter=MAX_STEPS,
    )
    train_features = feature_pipeline.transform(train_df).select(
        F.col("is_fault").cast("double").alias("label"), "features"
    )
    try:
        model = regression.fit(train_features.persist())
    finally:
        train_features.unpersist()
    # Summation order across tasks is nondeterministic. Round to keep floating-point noise out of rankings.
    probability = F.round(vector_to_array(F.col("probability"))[1], PROBABILITY_DIGITS)
    return model.transform(feature_pipeline.transform(predict_df)).select(
        *predict_df.columns, probability.alias("fault_chance")
    )


def triage_undetermined(items: DataFrame) -> DataFrame:
    """Rank undetermined items for inspection by fault probability, training on the items that have a verdict."""
    tokenized = items.select(
        "item_id", "status", _description_tokens().alias("description")
    )
    train_df = tokenized.where(F.col("status").isin(*VERDICTS)).withColumn(
        "is_fault", F.col("status") == FAULT
    )
    scored = _with_fault_probability(
        train_df, tokenized.where(F.col("status") == UNDETERMINED)
    )
    sort_keys = [F.desc("fault_chance"), F.asc("item_id")]
    return with_position(
        scored.select("item_id", "fault_chance"), sort_keys, "review_position"
    )


def with_first_verdict(ranked: DataFrame, updates: DataFrame) -> DataFrame:
    """Add each item's first 'normal' or 'fault' status from ``updates``, for evaluating a ranking."""
    verdicts = updates.where(F.col("status").isin(*VERDICTS))
    first_verdicts = verdicts.groupBy("item_id").agg(
        F.min_by("status", "seq").alias("first_verdict")
    )
    return ranked.join(first_verdicts, "item_id", "left")


def _history_features(
    last_status: Column, update_count: Column, fault_count: Column
) -> dict[str, Column]:
    stored_status_token = F.concat(F.lit("stored:"), status_class(F.col("status")))
    last_status_token = F.concat(
        F.lit("last:"),
        F.when(update_count > 0, status_class(last_status)).otherwise(
            stored_status_token
        ),
    )
    return {
        "description": _description_tokens(stored_status_token, last_status_token),
        "fault_evidence": F.log1p(fault_count),
        "other_evidence": F.log1p(update_count - fault_count),
    }


def predict_next_fault(
    items: DataFrame, updates: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the probability that each item's first update at or after ``cutoff`` is a fault, with the actual outcome.

    Training uses only updates before the cutoff. Each item's latest such update is its only example,
    with features from the preceding history, so a hot item has no more weight than any other.
    """
    is_before_cutoff = F.col("ts") < clock(cutoff)
    is_fault = F.col("status") == FAULT
    sort_key = F.struct(*EVENT_TIME_ORDER)
    history_stats = (
        KeyedLog.of(updates.where(is_before_cutoff), order=EVENT_TIME_ORDER)
        .distinct()
        .scan(before=lag_columns("status"))
        .aggregate(
            F.count("*").alias("past_updates"),
            F.count_if(is_fault).alias("past_faults"),
            F.max_by(F.struct("status", "before"), sort_key).alias("last"),
        )
    )
    items_with_history = saved(
        items.select("item_id", "name", "image", "status")
        .join(history_stats, "item_id", "left")
        .fillna(0),
        "pasts",
    )

    past_updates = F.col("past_updates")
    past_faults = F.col("past_faults")
    faults_before_last = past_faults - F.col("is_fault").cast("int")
    train_df = (
        items_with_history.where(past_updates > 0)
        .withColumn("is_fault", F.col("last.status") == FAULT)
        .withColumns(
            _history_features(
                F.col("last.before.status"), past_updates - 1, faults_before_last
            )
        )
    )
    predict_df = items_with_history.withColumns(
        _history_features(F.col("last.status"), past_updates, past_faults)
    )
    outcomes = (
        updates.where(~is_before_cutoff)
        .groupBy("item_id")
        .agg(F.min_by(is_fault, sort_key).alias("next_is_fault"))
    )
    return (
        _with_fault_probability(train_df, predict_df, _NUMERIC_HISTORY_FEATURES)
        .join(outcomes, "item_id", "left")
        .select("item_id", "past_updates", "next_is_fault", "fault_chance")
    )
