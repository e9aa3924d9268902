"""Fault reports: episode durations, flapping items and daily spikes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemflow.functions.clock import DAY, SECOND, interval, local_day, micros_between
from itemflow.functions.status import FAULT, VERDICTS
from itemflow.plans.materialize import saved
from itemflow.plans.measures import lag_columns, running_sum
from itemflow.plans.quantiles import exact_quantiles
from itemflow.reports.timeline import EVENT_TIME_ORDER, get_stored_item_updates


def build_fault_episodes(
    items: DataFrame, updates: DataFrame, carrying: Sequence[str] = ()
) -> DataFrame:
    """Return one row per run of consecutive 'fault' updates for an item, with its closing update, if any.

    Runs are numbered by the count of preceding non-fault updates, so a run and its closing update
    share a number. ``carrying`` lists the item columns to include with each episode.
    """
    is_fault = F.col("status") == FAULT
    non_fault_flag = F.when(is_fault, 0).otherwise(1)
    return (
        get_stored_item_updates(items, updates, EVENT_TIME_ORDER, carrying)
        .scan(closed_so_far=running_sum(non_fault_flag))
        .aggregate(
            F.min(F.struct(*EVENT_TIME_ORDER)).alias("start"),
            F.count_if(is_fault).alias("report_count"),
            F.max(F.when(~is_fault, F.struct("ts", "status"))).alias("end"),
            by=[(F.col("closed_so_far") - non_fault_flag).alias("run_no"), *carrying],
        )
        .where(F.col("report_count") > 0)
        .select(
            "item_id",
            *carrying,
            F.col("start.seq").alias("start_seq"),
            F.col("start.ts").alias("start_ts"),
            "report_count",
            F.col("end.ts").alias("end_ts"),
            F.col("end.status").alias("end_status"),
            micros_between(F.col("start.ts"), F.col("end.ts")).alias("duration_micros"),
        )
    )


def compute_repair_times_by_name(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Return fault episode counts per item name, with the mean, median and p90 seconds of closed episodes."""
    named_episodes = build_fault_episodes(items, updates, carrying=["name"])
    episodes = saved(
        named_episodes.select(
            "name", (F.col("duration_micros") / SECOND).alias("seconds")
        ),
        "episodes",
    )
    episode_stats = episodes.groupBy("name").agg(
        F.count("*").alias("episode_count"),
        F.count_if(F.col("seconds").isNull()).alias("open_count"),
        F.avg("seconds").alias("mean_seconds"),
    )
    closed_episodes = episodes.where(F.col("seconds").isNotNull())
    quantiles = exact_quantiles(
        closed_episodes, "name", "seconds", {"median_seconds": 0.5, "p90_seconds": 0.9}
    )
    return episode_stats.join(
        quantiles.withColumnRenamed("name", "closed_name"),
        F.col("name").eqNullSafe(F.col("closed_name")),
        "left",
    ).drop("closed_name")


def detect_flapping_items(
    items: DataFrame, updates: DataFrame, window_micros: int = DAY, min_flips: int = 3
) -> DataFrame:
    """Return items that flipped between 'normal' and 'fault' at least ``min_flips`` times within one window.

    A sliding frame would rescan the whole window for every flip. Instead, each flip emits +1 at its
    timestamp and -1 one window later, and the running sum of those deltas is the windowed flip count.
    """

    def build_window_deltas(flips: DataFrame) -> DataFrame:
        deltas = F.create_map(
            "ts", F.lit(1), F.col("ts") + interval(window_micros), F.lit(-1)
        )
        return (
            flips.select("item_id", "seq", F.explode(deltas).alias("ts", "step"))
            .groupBy("item_id", "ts")
            .agg(
                F.min("seq").alias("seq"),
                F.sum("step").alias("step"),
                F.count_if(F.col("step") > 0).alias("flips"),
            )
        )

    peak = F.min(F.struct((-F.col("load")).alias("negated_load"), "ts"))
    return (
        get_stored_item_updates(
            items, updates.where(F.col("status").isin(*VERDICTS)), EVENT_TIME_ORDER
        )
        .scan(before=lag_columns("status"))
        .where(F.col("before.status") != F.col("status"))
        .apply(build_window_deltas)
        .recut()
        .scan(load=running_sum(F.col("step")))
        .aggregate(
            F.sum("flips").alias("flip_count"),
            F.max("load").alias("peak_flips"),
            peak["ts"].alias("peak_ts"),
        )
        .where(F.col("peak_flips") >= min_flips)
    )


def detect_fault_spike_days(
    items: DataFrame,
    updates: DataFrame,
    min_items: int = 3,
    baseline_days: int = 7,
    factor: int = 2,
) -> DataFrame:
    """Return, per item name, days when the faulty item count exceeded ``factor`` times the trailing daily mean.

    Days at the start of the log that lack a full baseline window are excluded.
    """
    dated_updates = updates.withColumn("local_day", local_day(F.col("ts")))
    first_eligible_day = dated_updates.agg(
        F.date_add(F.min("local_day"), baseline_days)
    ).scalar()
    baseline_window = (
        Window.partitionBy("name")
        .orderBy(F.unix_date("local_day"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        dated_updates.where(F.col("status") == FAULT)
        .select("item_id", "local_day")
        .distinct()
        .join(items.select("item_id", "name"), "item_id")
        .groupBy("name", "local_day")
        .agg(F.count("*").alias("fault_items"))
        .withColumn(
            "prior_sum",
            F.coalesce(F.sum("fault_items").over(baseline_window), F.lit(0)),
        )
        .where(F.col("local_day") >= first_eligible_day)
        .where(F.col("fault_items") >= min_items)
        .where(baseline_days * F.col("fault_items") > factor * F.col("prior_sum"))
    )
