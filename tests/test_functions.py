"""Tests for timestamp, status, default value and ID functions."""

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from itemflow import apply_defaults, assign_ids, local_stamp, status_code, status_name
from itemflow.functions.clock import (
    HOUR,
    check_stamp,
    floor_to,
    local_day,
    micros_between,
)
from itemflow.functions.status import intended_status
from tests.frames import create_df, item, create_items_df, rows

UUID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def evaluate(spark, data_type, cases, column_fn):
    return dict(
        rows(
            create_df(spark, f"x {data_type}", [(case,) for case in cases]).select(
                "x", column_fn(F.col("x"))
            )
        )
    )


def test_local_timestamps_are_utc_plus_eight_truncated_to_seconds(spark):
    cases = {
        datetime(2023, 12, 31, 16, 0, 0, 999_999): "2024-01-01 00:00:00",
        datetime(2024, 3, 9, 18, 30): "2024-03-10 02:30:00",
        datetime(2024, 3, 10, 2, 30): "2024-03-10 10:30:00",
    }
    assert evaluate(spark, "timestamp_ntz", cases, local_stamp) == cases


def test_input_timestamp_defaults_to_current_utc_time(spark):
    [(timestamp,)] = rows(spark.range(1).select(local_stamp()))
    expected = datetime.now(timezone.utc).replace(tzinfo=None) + timedelta(hours=8)
    assert abs(datetime.fromisoformat(timestamp) - expected) < timedelta(minutes=5)


def test_timezone_aware_datetime_is_converted(spark):
    noon_in_paris = datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=1)))
    assert rows(spark.range(1).select(local_stamp(noon_in_paris))) == [
        ("2024-01-01 19:00:00",)
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    new_york_dst_gap = datetime(2024, 3, 10, 2, 30)
    local_midnight = datetime(2024, 3, 10, 16)
    timestamps_df = create_df(
        spark, "a timestamp_ntz, b timestamp_ntz", [(new_york_dst_gap, local_midnight)]
    )
    a, b = F.col("a"), F.col("b")
    assert rows(
        timestamps_df.select(floor_to(a, HOUR), micros_between(a, b), local_day(b))
    ) == [(datetime(2024, 3, 10, 2), 27 * HOUR // 2, date(2024, 3, 11))]


def test_floor_to_rounds_pre_epoch_timestamps_down(spark):
    cases = {datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23)}
    assert (
        evaluate(spark, "timestamp_ntz", cases, lambda ts: floor_to(ts, HOUR)) == cases
    )


def test_timestamp_strings_are_classified_by_validity(spark):
    cases = {
        None: "missing",
        "2024-02-29 23:59:59": "ok",
        "1582-10-10 00:00:00": "ok",
        "2023-02-29 00:00:00": "impossible",
        "2023-01-01 23:59:60": "impossible",
        "0000-01-01 00:00:00": "impossible",
        "2023-01-01T00:00:00": "bad_format",
        "2023-01-01 00:00:00\n": "bad_format",
    }
    assert evaluate(spark, "string", cases, check_stamp) == cases


def test_status_codes_and_names(spark):
    codes = {
        "undetermined": 1,
        "normal": 2,
        "fault": 3,
        "Fault": None,
        "3": None,
        None: None,
    }
    names = {1: "undetermined", 2: "normal", 3: "fault", 0: None, None: None}
    assert evaluate(spark, "string", codes, status_code) == codes
    assert evaluate(spark, "bigint", names, status_name) == names


def test_status_normalization_ignores_only_spaces_and_ascii_case(spark):
    cases = {
        " FAULT ": "fault",
        " 2": "normal",
        "\tfault": None,
        "UNDETERM\u0130NED": None,
        "": None,
    }
    assert evaluate(spark, "string", cases, intended_status) == cases


def test_defaults_fill_only_nulls(spark):
    incomplete_df = create_items_df(
        spark, [(None,) * 6, item("1", status="", created_at="", updated_at=" ")]
    )
    assert rows(apply_defaults(incomplete_df, datetime(2024, 1, 1))) == [
        (
            None,
            None,
            None,
            "undetermined",
            "2024-01-01 08:00:00",
            "2024-01-01 08:00:00",
        ),
        item("1", status="", created_at="", updated_at=" "),
    ]


def test_ids_are_derived_from_namespace_and_seq(spark):
    input_df = create_df(
        spark, "seq bigint, item_id string", [(1, None), (1, None), (2, None), (3, "")]
    )

    def generate_ids(namespace):
        return [item_id for _, item_id in rows(assign_ids(input_df, namespace))]

    first_id, redelivered_id, second_id, existing_id = generate_ids("a")
    assert first_id == redelivered_id != second_id and existing_id == ""
    assert UUID_PATTERN.fullmatch(first_id)
    assert generate_ids("a")[0] == first_id != generate_ids("b")[0]
    assert len(set(generate_ids(None))) == 4
