"""Build the response to each routed request: outcome, HTTP status code, item columns and JSON body."""

from functools import partial, reduce
from http import HTTPStatus

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemflow.operators.export import item_to_json
from itemflow.operators.replay import NOT_FOUND, OK
from itemflow.operators.requests import classify_create_requests
from itemflow.operators.routing import BAD_METHOD, CREATE, LIST, OTHER_PATH
from itemflow.operators.validation import INVALID, VALID, is_complete
from itemflow.schemas import ITEM_SCHEMA, VALUE_COLUMNS

INCOMPLETE, UNROUTED = "incomplete", "unrouted"
GATEWAY_NAMESPACE = "gateway"
RESPONSE_SCHEMA = (
    "seq bigint, route string, outcome string, sort_column string, direction string, item_count bigint, "
    f"list_position bigint, {ITEM_SCHEMA}, body string, http_status int, errors array<string>"
)


def build_responses(
    routed_requests: DataFrame, item_responses: DataFrame, list_responses: DataFrame
) -> DataFrame:
    """Build ``RESPONSE_SCHEMA`` rows for routed requests, given their fetch, update and list responses.

    A list request keeps all its response rows; any other request gets one row. Only 'ok' rows include an item,
    serialized as JSON in ``body``. An item with a null field cannot be served and is marked 'incomplete'. For creates,
    ``item_id`` is the client-supplied ID; a generated ID appears only in ``body``.
    """
    route, outcome = F.col("route"), F.col("outcome")
    creates = classify_create_requests(
        routed_requests.where(route == CREATE).drop("item_id"), GATEWAY_NAMESPACE
    )
    response_dfs = [
        item_responses.withColumn(
            "outcome",
            F.when((outcome == OK) & ~is_complete(), INCOMPLETE).otherwise(outcome),
        ),
        creates.withColumn("outcome", F.when(outcome == VALID, OK).otherwise(outcome)),
        list_responses.withColumns({"route": F.lit(LIST), "outcome": F.lit(OK)}),
        routed_requests.where(route.isin(BAD_METHOD, OTHER_PATH)).withColumn(
            "outcome", F.lit(UNROUTED)
        ),
    ]
    http_status = (
        F.when(route == BAD_METHOD, HTTPStatus.METHOD_NOT_ALLOWED.value)
        .when(outcome.isin(NOT_FOUND, UNROUTED), HTTPStatus.NOT_FOUND.value)
        .when(outcome == INVALID, HTTPStatus.UNPROCESSABLE_ENTITY.value)
        .when(outcome == INCOMPLETE, HTTPStatus.INTERNAL_SERVER_ERROR.value)
        .otherwise(HTTPStatus.OK.value)
    )
    response_columns = {
        "item_id": F.when(route != CREATE, F.col("item_id")).when(
            outcome == OK, F.col("given_id")
        ),
        **{name: F.when(outcome == OK, F.col(name)) for name in VALUE_COLUMNS},
        "body": F.when((outcome == OK) & is_complete(), item_to_json()),
        "http_status": http_status,
    }
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), response_dfs
    ).withColumns(response_columns)
