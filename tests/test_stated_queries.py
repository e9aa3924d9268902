"""Tests that every query with a SQL equivalent matches it exactly and uses a scalable physical plan."""

import re

import pytest

from itemflow.queries import streams
from tests.compare import assert_matches_sql
from tests.frames import get_physical_plan, written_plans
from tests.stated_queries import QUERY_SQL_PAIRS

ALL_QUERY_CASES = [
    pytest.param(query, statement, id=query.__name__)
    for query, statement in QUERY_SQL_PAIRS
]
# The streaming tests already run these jobs on the edge-case rows under more demanding conditions than a backfill.
BATCH_QUERY_CASES = [
    case for case in ALL_QUERY_CASES if case.values[0].__module__ != streams.__name__
]

DISALLOWED_PLAN_NODES = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)
SINGLE_TASK_SORT = re.compile(r"Sort .*\n.*Exchange SinglePartition")


def assert_query_matches_sql(spark, query, statement, data_dir):
    with written_plans() as plans:
        result = query(spark, data_dir)
    for plan in [*plans, get_physical_plan(result)]:
        assert not DISALLOWED_PLAN_NODES.search(plan)
        assert not SINGLE_TASK_SORT.search(plan)
    assert_matches_sql(result, statement, data_dir)


@pytest.mark.parametrize(("query", "statement"), ALL_QUERY_CASES)
def test_sample_data(spark, sample_dir, query, statement):
    assert_query_matches_sql(spark, query, statement, sample_dir)


@pytest.mark.parametrize(("query", "statement"), BATCH_QUERY_CASES)
def test_edge_case_rows_with_hot_keys(spark, awkward_dir, hot_keys, query, statement):
    assert_query_matches_sql(spark, query, statement, awkward_dir)


@pytest.mark.parametrize(("query", "statement"), ALL_QUERY_CASES)
def test_empty_tables(spark, empty_dir, query, statement):
    assert_query_matches_sql(spark, query, statement, empty_dir)
