"""Rate-limit requests with a token bucket and a monthly quota per caller.

A throttled request consumes no token, so each balance depends on the previous one and no window function can compute
it. One task per caller would not scale under skew, as a single caller may send half the traffic. Instead, each caller's
requests are split into chunks that are simulated in parallel from estimated opening balances. Each simulation (a trial)
yields a small summary, which is used to propagate balances from the caller's first chunk: exactly while each closing
balance has been simulated as the next opening balance, and by estimate after that. Each iteration removes the resolved
chunks and simulates the rest from the new estimates. Finally, every chunk is replayed from its exact opening balance.

The iteration count depends on the traffic pattern, not its volume. A caller with less than one chunk needs none. An
idle gap makes a chunk's closing balance independent of its opening balance, an overflow usually does, and under
overload only the fractional token carries over. Periodic traffic on a very small bucket preserves its phase
indefinitely, so estimates do not help. Those chunks are probed with a progressively finer grid of opening balances,
which covers all phases in a number of iterations logarithmic in the number of phases.

Balances are integer microtokens, so a rate in tokens per second equals the refill in microtokens per microsecond.
"""

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.functions.clock import micros_between
from itemflow.plans.keyed_log import KeyedLog
from itemflow.plans.materialize import saved
from itemflow.plans.measures import lag_columns, running_sum

ADMITTED = "admitted"
THROTTLED = "throttled"
OVER_QUOTA = "over_quota"
# Default usage plan per caller: burst size, requests per second and requests per month.
BURST_LIMIT = 200
RATE_LIMIT = 100
MONTHLY_QUOTA = 5000
UNITS_PER_TOKEN = 1_000_000
CHUNK_REQUESTS = 1 << 15
# Maximum chunks and probes per caller in one iteration. This bounds the size of the row that holds their summaries.
CHAINED_CHUNKS, CHAINED_PROBES = 1 << 16, 1 << 20
# A chunk still unresolved after ESTIMATED_PASSES iterations is simulated from every closing balance of the previous
# chunk, and from a grid of opening balances that grows by a factor of PROBE_GROWTH per iteration.
ESTIMATED_PASSES = 3
PROBE_GROWTH = 4
MAX_PROBES = 1 << 12
# Appending to an array copies it, so balances are accumulated in batches of this size.
_GATHERED = 256


class UsagePlan(NamedTuple):
    """Per-caller limits: bucket capacity in tokens, tokens refilled per second, and admitted requests per UTC month."""

    burst: int = BURST_LIMIT
    rate: int = RATE_LIMIT
    quota: int = MONTHLY_QUOTA

    def capacity(self) -> Column:
        """Return the bucket capacity in microtokens."""
        return F.lit(self.burst * UNITS_PER_TOKEN).cast("bigint")

    def regained(self, since: Column, until: Column) -> Column:
        """Return the microtokens refilled between two timestamps, or the full capacity if ``since`` is null."""
        fill_time_micros = math.ceil(self.burst * UNITS_PER_TOKEN / max(self.rate, 1))
        refill = (
            F.least(micros_between(since, until), F.lit(fill_time_micros)) * self.rate
        )
        return F.when(since.isNull(), self.capacity()).otherwise(refill)


def _tokens_consumed(balance: Column, request_count: Column) -> Column:
    return F.least(
        F.call_function("div", balance, F.lit(UNITS_PER_TOKEN)), request_count
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _balances_before(
    steps: Column, opening: Column, update_balance: Callable[[Column, Column], Column]
) -> Column:
    """Return the balance before each element of ``steps``, as an exclusive scan with ``update_balance``."""
    empty_array = F.array().cast("array<bigint>")

    def scan_step(state: Column, step: Column) -> Column:
        return _struct(
            now=update_balance(state["now"], step),
            past=F.concat(state["past"], F.array(state["now"])),
        )

    def scan_batch(state: Column, start: Column) -> Column:
        def merge_batch(batch_state: Column) -> Column:
            return _struct(
                now=batch_state["now"],
                past=F.concat(state["past"], batch_state["past"]),
            )

        return F.aggregate(
            F.slice(steps, start, _GATHERED),
            _struct(now=state["now"], past=empty_array),
            scan_step,
            merge_batch,
        )

    batch_starts = F.sequence(F.lit(1), F.size(steps), F.lit(_GATHERED))
    return F.aggregate(
        batch_starts,
        _struct(now=opening, past=empty_array),
        scan_batch,
        lambda state: state["past"],
    )


def _refill_balance(balance: Column, refill: Column, plan: UsagePlan) -> Column:
    return F.least(balance + refill, plan.capacity())


def _balance_after(
    previous_balance: Column, instant: Column, plan: UsagePlan
) -> Column:
    balance = _refill_balance(previous_balance, instant["gain"], plan)
    return balance - _tokens_consumed(balance, instant["requests"]) * UNITS_PER_TOKEN


def _simulate_chunk(opening: Column, plan: UsagePlan) -> Column:
    """Simulate a chunk's ``instants`` from ``opening``, returning the closing balance and overflow and depletion flags."""

    def apply_instant(state: Column, instant: Column) -> Column:
        uncapped_balance = state["closing"] + instant["gain"]
        return _struct(
            opening=opening,
            closing=_balance_after(state["closing"], instant, plan),
            ran_over=state["ran_over"] | (uncapped_balance > plan.capacity()),
            ran_dry=state["ran_dry"]
            | (uncapped_balance < instant["requests"] * UNITS_PER_TOKEN),
        )

    initial_state = _struct(
        opening=opening, closing=opening, ran_over=F.lit(False), ran_dry=F.lit(False)
    )
    return F.aggregate("instants", initial_state, apply_instant)


def _estimate_closing_balance(
    opening: Column, chunk: Column, plan: UsagePlan
) -> Column:
    """Estimate a chunk's closing balance from its nearest trial.

    The result is exact if that trial used the same opening balance or the closing balance is independent of it.
    A change in the opening balance carries through unless the bucket overflows. If the bucket is depleted, only the
    fractional token carries through.
    """

    def estimate(trial: Column) -> Column:
        delta = opening - trial["opening"]
        closing = trial["closing"]
        adjusted = (
            F.when(chunk["forgets"] | trial["ran_over"], closing)
            .when(
                trial["ran_dry"],
                closing
                - closing % UNITS_PER_TOKEN
                + F.pmod(closing + delta, F.lit(UNITS_PER_TOKEN)),
            )
            .otherwise(
                F.greatest(
                    closing + delta, F.pmod(closing + delta, F.lit(UNITS_PER_TOKEN))
                )
            )
        )
        return _struct(
            off_phase=delta % UNITS_PER_TOKEN != 0,
            distance=F.abs(delta),
            closing=F.least(adjusted, plan.capacity()),
        )

    return F.array_min(F.transform(chunk["trials"], estimate))["closing"]


def _build_balance_grid(probes: int, plan: UsagePlan) -> Column:
    """Return ``probes`` evenly spaced balances from zero up to capacity.

    A grid contains every grid whose size divides its own.
    """
    capacity = plan.capacity().cast("decimal(20)")
    steps = F.sequence(F.lit(0), F.lit(probes - 1))
    return F.transform(
        steps, lambda step: F.call_function("div", capacity * step, F.lit(probes))
    )


def _propagate_opening_balances(
    active: DataFrame, plan: UsagePlan, probes: int
) -> DataFrame:
    """Update each chunk's ``opening``, set ``is_settled``, and list the balances to simulate next in ``to_try``.

    The opening balance of each caller's first chunk must be exact. If ``probes`` is 0, only the estimate is a candidate.
    """
    caller_window = Window.partitionBy("caller").orderBy("chunk")
    summary_cols = ["chunk", "forgets", "trials", "opening"]
    max_chunks = min(CHAINED_CHUNKS, CHAINED_PROBES // max(probes, 1))
    active = active.withColumn(
        "is_near", F.row_number().over(caller_window) <= max_chunks
    )
    chains = (
        active.where("is_near")
        .groupBy("caller")
        .agg(F.sort_array(F.collect_list(F.struct(summary_cols))).alias("line"))
    )
    chain = F.col("line")
    opening = F.col("opening")
    trials = F.col("trials")
    openings = _balances_before(
        chain,
        chain[0]["opening"],
        lambda balance, chunk: _estimate_closing_balance(balance, chunk, plan),
    )
    updated_chain = F.zip_with(
        chain, openings, lambda chunk, balance: chunk.withField("opening", balance)
    )
    propagated = chains.select(
        "caller", F.size(chain).alias("length"), F.inline(updated_chain)
    )

    # A caller's last chunk has no trials, because nothing depends on its closing balance.
    depends_on_opening = ~F.col("forgets") & trials.isNotNull()
    is_exact = ~depends_on_opening | F.array_contains(trials["opening"], opening)
    candidates = F.array(opening)
    if probes:
        # Each iteration resolves at least one chunk, so a chain much shorter than the grid converges faster without it.
        grid = F.when(
            F.col("length") * PROBE_GROWTH >= probes, _build_balance_grid(probes, plan)
        ).otherwise(candidates)
        candidates = F.coalesce(
            F.concat(candidates, grid, F.lag(trials["closing"]).over(caller_window)),
            candidates,
        )
    status_cols = {
        "is_settled": F.bool_and(is_exact).over(caller_window)
        & (F.row_number().over(caller_window) < max_chunks),
        "to_try": F.when(
            depends_on_opening, F.array_except(candidates, trials["opening"])
        ),
    }
    deferred = active.where("NOT is_near").select(
        "caller", *summary_cols, F.lit(False).alias("is_settled")
    )
    return (
        propagated.withColumns(status_cols)
        .drop("length")
        .unionByName(deferred, allowMissingColumns=True)
    )


def _resolve_opening_balances(chunks: DataFrame, plan: UsagePlan) -> DataFrame:
    """Compute the exact ``opening`` balance of every chunk for callers with multiple chunks."""
    active = chunks.where(F.isnotnull("trials") | (F.col("chunk") > 0)).withColumn(
        "opening", plan.capacity()
    )
    resolved = [active.limit(0)]
    join_keys = ["caller", "chunk"]
    unresolved = active
    while not unresolved.isEmpty():
        extra_iterations = len(resolved) - ESTIMATED_PASSES
        probes = (
            min(PROBE_GROWTH**extra_iterations, MAX_PROBES)
            if extra_iterations > 0
            else 0
        )
        propagated = saved(
            _propagate_opening_balances(active, plan, probes), "chained-chunks"
        )
        resolved.append(propagated.where("is_settled"))
        unresolved = propagated.where("NOT is_settled")
        new_trials = (
            unresolved.where(F.size("to_try") > 0)
            .select(*join_keys, "to_try")
            .join(chunks.where("NOT forgets"), join_keys)
        )
        new_trials = new_trials.select(
            *join_keys,
            F.transform("to_try", lambda opening: _simulate_chunk(opening, plan)).alias(
                "new"
            ),
        )
        trials = F.coalesce(F.concat("trials", "new"), "trials")
        active = unresolved.join(new_trials, join_keys, "left").withColumn(
            "trials", trials
        )
    return reduce(
        DataFrame.union, (df.select(*join_keys, "opening") for df in resolved)
    )


def _with_balances(instants: DataFrame, plan: UsagePlan) -> DataFrame:
    """For each caller and timestamp, add the ``chunk``, the available ``balance`` and the tokens consumed (``taken``)."""
    chunk = F.call_function(
        "div", F.col("first_place") - 1, F.lit(CHUNK_REQUESTS)
    ).alias("chunk")
    chunks = instants.groupBy("caller", chunk).agg(
        F.sort_array(
            F.collect_list(F.struct("ts", "gain", "requests", "first_place"))
        ).alias("instants"),
        (F.max("gain") >= plan.capacity()).alias("forgets"),
        F.max(F.col("first_place") + F.col("requests")).alias("next_place"),
    )
    is_full = F.col("next_place") > (F.col("chunk") + 1) * CHUNK_REQUESTS
    chunks = saved(
        chunks.withColumn(
            "trials", F.when(is_full, F.array(_simulate_chunk(plan.capacity(), plan)))
        ),
        "chunks",
    )
    opening = F.coalesce("opening", plan.capacity())
    previous_balances = _balances_before(
        F.col("instants"),
        opening,
        lambda balance, instant: _balance_after(balance, instant, plan),
    )

    def with_balance(instant: Column, previous_balance: Column) -> Column:
        return instant.withField(
            "balance", _refill_balance(previous_balance, instant["gain"], plan)
        )

    replayed = chunks.join(
        _resolve_opening_balances(chunks, plan), ["caller", "chunk"], "left"
    )
    replayed = replayed.select(
        "caller",
        "chunk",
        F.inline(F.zip_with("instants", previous_balances, with_balance)),
    )
    return saved(
        replayed.withColumn(
            "taken", _tokens_consumed(F.col("balance"), F.col("requests"))
        ),
        "balances",
    )


def _with_month_to_date_usage(instants: DataFrame) -> DataFrame:
    """Add ``taken_before``, the number of tokens the caller consumed earlier in the month."""
    instants = instants.withColumn("month", F.trunc(F.col("ts").cast("date"), "month"))
    chunk_keys = ["caller", "month", "chunk"]
    month_window = Window.partitionBy("caller", "month").orderBy("chunk")
    chunk_window = Window.partitionBy(chunk_keys).orderBy("ts")
    chunk_usage = instants.groupBy(chunk_keys).agg(F.sum("taken").alias("taken"))
    chunk_usage = chunk_usage.select(
        *chunk_keys,
        (F.sum("taken").over(month_window) - F.col("taken")).alias("before_part"),
    )
    prior_usage = (
        F.col("before_part") + F.sum("taken").over(chunk_window) - F.col("taken")
    )
    return instants.join(chunk_usage, chunk_keys).withColumn(
        "taken_before", prior_usage
    )


def throttle(requests: DataFrame, plan: UsagePlan = UsagePlan()) -> DataFrame:
    """Deduplicate and rate-limit each caller's requests, ordered by ``ts`` and then ``seq``.

    Anonymous requests count as a single caller. The ``outcome`` is 'throttled' if no whole token is available,
    else 'over_quota' if the monthly quota is exhausted, else 'admitted'. Every request that is not throttled
    consumes a token. ``microtokens_left`` and ``quota_left`` are the caller's balances just after the request.
    """
    if min(plan) < 0:
        raise ValueError(f"limits cannot be negative: {plan}")
    keyed_requests = requests.withColumn(
        "caller", F.coalesce(F.col("caller_id").cast("string"), F.lit(""))
    )
    log = KeyedLog.of(keyed_requests, "caller", ["ts", "seq"]).distinct()
    numbered = saved(
        log.scan(place=running_sum(F.lit(1)), last=lag_columns("ts")).rows(),
        "numbered-requests",
    )
    instants = numbered.groupBy("caller", "ts").agg(
        F.max(plan.regained(F.col("last.ts"), F.col("ts"))).alias("gain"),
        F.count("*").alias("requests"),
        F.min("place").alias("first_place"),
    )
    join_key = F.concat_ws(" ", "caller", "ts").alias("instant")
    instants = _with_month_to_date_usage(_with_balances(instants, plan))
    instants = instants.select(
        join_key, "first_place", "balance", "taken", "taken_before"
    )

    rank_in_instant = F.col("place") - F.col("first_place") + 1
    consumed = F.least(rank_in_instant, "taken")
    monthly_usage = F.col("taken_before") + consumed
    outcome = (
        F.when(rank_in_instant > F.col("taken"), THROTTLED)
        .when(monthly_usage > plan.quota, OVER_QUOTA)
        .otherwise(ADMITTED)
    )
    joined = KeyedLog.of(numbered.select("*", join_key), "instant").join(
        instants, "inner"
    )
    return joined.rows().select(
        *requests.columns,
        outcome.alias("outcome"),
        (F.col("balance") - consumed * UNITS_PER_TOKEN).alias("microtokens_left"),
        F.greatest(plan.quota - monthly_usage, F.lit(0)).alias("quota_left"),
    )
