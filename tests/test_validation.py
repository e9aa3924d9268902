"""Tests for record and request body validation. The malformed bodies are synthetic test data."""

import json

from hypothesis import given
from hypothesis import strategies as st

from itemflow import ITEM_COLUMNS, project_items, validate_items, validate_updates
from itemflow.operators.validation import validate_item_bodies, validate_update_bodies
from tests.frames import create_df, item, create_items_df, collect_records, rows
from tests.plain_json import validate_body

EDGE_CASE_BODIES = [
    *[None, "", " ", "null", "7", '"fault"', "[]", "{}", "status=fault"],
    *[
        '{"status":"a"} x',
        '{"status":"a"}{}',
        '{"status":"a"}}',
        '{"status":"a"}]',
        '{"status":"a"},1]',
    ],
    *[
        '{"status":"a",}',
        "{'status':'a'}",
        '{status:"a"}',
        '{"status":NaN}',
        '{"status":01}',
        '/**/{"status":"a"}',
    ],
    *[
        '{"status":"a\tb"}',
        '{"status":"\\x"}',
        '\ufeff{"status":"a"}',
        ' \n{"status" : "a"}\r\n',
    ],
    *[
        '{"status":"a","status":"a"}',
        '{"status":"a","st\\u0061tus":"b"}',
        '{"status":"a","b":[{"c":1,"c":2}]}',
    ],
    *[
        '{"st\\u0061tus":"\\u00e9\\ud83d\\udd52\\u0000"}',
        '{"Status":"a"}',
        '{"Status":1,"status":" a "}',
    ],
    *[
        '{"status":null}',
        '{"status":"null"}',
        '{"status":{}}',
        '{"status":[]}',
        '{"status":"{}"}',
        '{"status":""}',
    ],
    *['{"status":100000000000000000000}', '{"status":-0}', '{"status":0.125}'],
    *[
        '{"status":3}',
        '{"status":-2.5}',
        '{"status":true}',
        '{"status":' + "9" * 45 + "}",
        '{"data":{"status":"a"}}',
    ],
]

texts = st.text(st.characters(exclude_categories=["Cs"]), max_size=5)
values = st.one_of(
    texts,
    texts,
    texts,
    st.integers(),
    st.booleans(),
    st.none(),
    st.lists(texts, max_size=1),
)
members = st.fixed_dictionaries(
    dict.fromkeys(ITEM_COLUMNS[2:], texts), optional={"item_id": values, "name": values}
)
bodies = st.builds(
    lambda body, truncate_at, suffix: json.dumps(body)[:truncate_at] + suffix,
    members,
    st.sampled_from([None, None, None, -1, 20]),
    st.sampled_from(["", "", "", " ", "}", "]", ","]),
)


def assert_matches_reference_validation(validated_df, fields, optional=()):
    for row in collect_records(validated_df):
        errors, expected = validate_body(row["body"], fields, optional)
        assert row["errors"] == errors, row["body"]
        assert [row[field] for field in fields] == [
            expected.get(field) for field in fields
        ], row["body"]


def test_update_bodies_must_be_strict_json(spark):
    requests_df = create_df(
        spark, "body string", [(body,) for body in EDGE_CASE_BODIES]
    )
    assert_matches_reference_validation(validate_update_bodies(requests_df), ["status"])


def test_number_outside_double_range_preserves_original_text(spark):
    numbers = ["1e999", "-1E+999", "1e-999", "2e3"]
    requests_df = create_df(
        spark,
        "body string",
        [(f'{{"é": 1, "status" : {number} }}',) for number in numbers],
    )
    assert [
        row["status"] for row in collect_records(validate_update_bodies(requests_df))
    ] == numbers


def test_bodies_exceeding_parser_limits_are_rejected_not_dropped(spark):
    def build_body_with_extra_field(digits=1, name_length=1, depth=0):
        return f'{{"status":"a","{"n" * name_length}":{"[" * depth}{"9" * digits}{"]" * depth}}}'

    within_limits = [
        build_body_with_extra_field(digits=1000),
        build_body_with_extra_field(name_length=50_000),
        build_body_with_extra_field(depth=500),
    ]
    over_limits = [
        build_body_with_extra_field(digits=1001),
        build_body_with_extra_field(name_length=50_001),
        build_body_with_extra_field(depth=1000),
    ]
    valid_df, rejected_df = validate_updates(
        create_df(spark, "body string", zip(within_limits + over_limits))
    )
    assert rows(valid_df) == [("a",)] * 3
    assert rows(rejected_df) == [(body, ["body:malformed"]) for body in over_limits]


@given(st.lists(bodies, min_size=15, max_size=40))
def test_create_bodies_are_validated_per_field(spark, generated_bodies):
    requests_df = create_df(
        spark, "body string", [(body,) for body in generated_bodies]
    )
    assert_matches_reference_validation(
        validate_item_bodies(requests_df), ITEM_COLUMNS, optional={"item_id"}
    )


def test_every_update_request_is_valid_or_rejected_with_original_body(spark):
    requests_df = create_df(
        spark,
        "seq int, body string",
        [(1, '{"status":"retired","x":1}'), (2, "{}"), (2, "{}")],
    )
    valid_df, rejected_df = validate_updates(requests_df)
    assert collect_records(valid_df) == [{"seq": 1, "status": "retired"}]
    assert (
        collect_records(rejected_df)
        == [{"seq": 2, "body": "{}", "errors": ["status:missing"]}] * 2
    )


def test_item_id_is_optional_but_not_nullable_and_no_defaults_apply(spark):
    required_fields = dict(zip(ITEM_COLUMNS[1:], item(None)[1:]))
    payloads = [
        required_fields,
        {**required_fields, "item_id": None},
        {"name": [], "image": "", "created_at": "", "updated_at": ""},
    ]
    valid_df, rejected_df = validate_items(
        create_df(spark, "body string", [(json.dumps(body),) for body in payloads])
    )
    assert rows(valid_df) == [item(None)]
    assert [row["errors"] for row in collect_records(rejected_df)] == [
        ["item_id:null"],
        ["name:type", "status:missing"],
    ]


def test_records_with_null_fields_are_rejected(spark):
    valid_df, rejected_df = project_items(
        create_items_df(spark, [item("", name=""), item("2", name=None, status=None)])
    )
    assert rows(valid_df) == [item("", name="")]
    assert rows(rejected_df) == [
        (*item("2", name=None, status=None), ["name:null", "status:null"])
    ]
