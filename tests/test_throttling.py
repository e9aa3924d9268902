"""Tests for usage plan throttling against a sequential token bucket reference implementation."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from itemflow.functions.clock import HOUR
from itemflow.jobs.requests import throttle_requests
from itemflow.operators import throttling
from itemflow.operators.throttling import UNITS_PER_TOKEN, UsagePlan, throttle
from itemflow.sources.tables import table_path
from tests.frames import (
    collect_multiset,
    create_df,
    collect_records,
    rows,
    read_table_rows,
    written_plans,
)

CALL_SCHEMA = "seq bigint, caller_id bigint, ts timestamp_ntz"
MONTH_END = datetime(2024, 2, 1)


def simulate_throttling(calls, plan):
    decisions = []
    buckets = {}
    admitted_counts = Counter()
    for seq, caller, ts in sorted(set(calls), key=lambda call: (call[2], call[0])):
        balance, last_ts = buckets.get(caller, (plan.burst * UNITS_PER_TOKEN, ts))
        balance = min(
            plan.burst * UNITS_PER_TOKEN,
            balance + (ts - last_ts) // timedelta(microseconds=1) * plan.rate,
        )
        quota_key = caller, ts.year, ts.month
        outcome = (
            "throttled"
            if balance < UNITS_PER_TOKEN
            else (
                "over_quota" if admitted_counts[quota_key] >= plan.quota else "admitted"
            )
        )
        admitted_counts[quota_key] += outcome == "admitted"
        buckets[caller] = balance - UNITS_PER_TOKEN * (outcome != "throttled"), ts
        decisions.append(
            (
                seq,
                caller,
                ts,
                outcome,
                buckets[caller][0],
                plan.quota - admitted_counts[quota_key],
            )
        )
    return Counter(decisions)


def test_fractional_tokens_carry_over_and_new_month_resets_only_quota(spark):
    offsets_ms = [-900, -900, -900, -650, -400, 0, 100]
    calls = [
        (seq, None, MONTH_END + timedelta(milliseconds=offset))
        for seq, offset in enumerate(offsets_ms)
    ]
    decisions_df = throttle(
        create_df(spark, CALL_SCHEMA, calls * 2), UsagePlan(burst=2, rate=2, quota=2)
    )
    assert [row[3:] for row in rows(decisions_df.orderBy("seq"))] == [
        ("admitted", 1_000_000, 1),
        ("admitted", 0, 0),
        ("throttled", 0, 0),
        ("throttled", 500_000, 0),
        ("over_quota", 0, 0),
        ("throttled", 800_000, 2),
        ("admitted", 0, 1),
    ]


def count_passes_to_converge(spark, arrivals, plan):
    """Throttle ``(caller, offset_us)`` pairs, assert they match the reference, and return the pass count."""
    calls = [
        (seq, caller, MONTH_END + timedelta(microseconds=offset_us))
        for seq, (caller, offset_us) in enumerate(arrivals)
    ]
    with written_plans() as query_plans:
        decisions_df = throttle(create_df(spark, CALL_SCHEMA, calls), plan)
    assert collect_multiset(decisions_df) == simulate_throttling(calls, plan)
    assert (
        sum("collect_list(struct(ts" in query_plan for query_plan in query_plans) == 1
    )
    return sum("AS is_settled" in query_plan for query_plan in query_plans)


def test_sustained_traffic_converges_in_few_passes(spark, hot_keys, monkeypatch):
    monkeypatch.setattr(throttling, "CHUNK_REQUESTS", 100)
    rng = random.Random(0)
    plan = UsagePlan(burst=30, rate=7, quota=400)
    rates = {1: 80, 2: 8, 3: 7, None: 3}
    callers = [
        caller for caller, per_second in rates.items() for _ in range(180 * per_second)
    ]
    arrivals = [(caller, rng.randrange(-90_000_000, 90_000_000)) for caller in callers]
    assert 0 < count_passes_to_converge(spark, arrivals, plan) <= 8


def test_periodic_traffic_pass_count_with_small_bucket_depends_on_phases_not_duration(
    spark, monkeypatch
):
    monkeypatch.setattr(throttling, "CHUNK_REQUESTS", 101)
    arrivals = [
        (period, offset_us)
        for period in (300_000, 700_000)
        for offset_us in range(0, 2 * HOUR, period)
    ]
    assert count_passes_to_converge(spark, arrivals, UsagePlan(burst=1, rate=1)) <= 9


def test_periodic_traffic_pass_count_is_logarithmic_in_phase_count(spark, monkeypatch):
    monkeypatch.setattr(throttling, "CHUNK_REQUESTS", 257)
    arrivals = [
        (period, step * period)
        for period in (10_000, 10_300)
        for step in range(80 * 257)
    ]
    assert count_passes_to_converge(spark, arrivals, UsagePlan(burst=1, rate=1)) <= 10


@pytest.mark.parametrize("plan", [UsagePlan(5, 3, 50), UsagePlan(90, 0, 50)])
def test_caller_exceeding_chained_chunk_limit_converges_incrementally(
    spark, monkeypatch, plan
):
    monkeypatch.setattr(throttling, "CHUNK_REQUESTS", 40)
    monkeypatch.setattr(throttling, "CHAINED_CHUNKS", 3)
    rng = random.Random(1)
    assert count_passes_to_converge(
        spark,
        [(1, rng.randrange(40_000_000)) for _ in range(130)] + [(1, 30_000_000)] * 99,
        plan,
    )


def test_admitted_and_refused_requests_are_written_unchanged(spark, any_dir, out_dir):
    plan = UsagePlan(burst=2, rate=1, quota=40) if "awkward" in any_dir else UsagePlan()
    requests_by_seq = {
        row["seq"]: row for row in read_table_rows(any_dir, "gateway_requests")
    }
    decisions = collect_multiset(
        throttle_requests(
            spark, table_path(any_dir, "gateway_requests"), out_dir, *plan
        )
    )
    assert decisions == simulate_throttling(
        [(seq, row["caller_id"], row["ts"]) for seq, row in requests_by_seq.items()],
        plan,
    )
    output_rows = [
        row
        for name in ("admitted", "refused")
        for row in collect_records(spark.read.parquet(f"{out_dir}/{name}"))
    ]
    outcomes = Counter(
        (row["seq"], row.pop("outcome", "admitted")) for row in output_rows
    )
    assert outcomes == Counter((decision[0], decision[3]) for decision in decisions)
    assert {row["seq"]: row for row in output_rows} == requests_by_seq
