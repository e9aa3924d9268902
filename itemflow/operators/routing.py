"""Route gateway requests by URL path and HTTP method."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# URL path of the item collection; append a key to address a single item.
ITEMS_PATH = "/api/v1/items/"

FETCH = "fetch"
UPDATE = "update"
LIST = "list"
CREATE = "create"
BAD_METHOD = "bad_method"
OTHER_PATH = "other"


def route_requests(requests: DataFrame) -> DataFrame:
    """Assign each request a ``route`` and keep only the fields that route uses.

    Paths and methods must match exactly: nothing is decoded, trimmed or redirected.
    """
    path = F.col("url_path")
    method = F.col("http_method")
    route = F.col("route")
    key = F.when(
        path.startswith(ITEMS_PATH), F.substr(path, F.lit(len(ITEMS_PATH) + 1))
    )
    collection_route = (
        F.when(method == "GET", LIST)
        .when(method == "POST", CREATE)
        .otherwise(BAD_METHOD)
    )
    item_route = (
        F.when(method == "GET", FETCH)
        .when(method == "PATCH", UPDATE)
        .otherwise(BAD_METHOD)
    )
    return requests.withColumn(
        "route",
        F.when(key == "", collection_route)
        .when(~key.contains("/"), item_route)
        .otherwise(OTHER_PATH),
    ).select(
        "seq",
        "ts",
        "route",
        F.when(route.isin(FETCH, UPDATE), key).alias("item_id"),
        F.when(route == LIST, F.col("params.created_at")).alias("created_at_arg"),
        F.when(route == LIST, F.col("params.updated_at")).alias("updated_at_arg"),
        F.when(route.isin(CREATE, UPDATE), F.col("body")).alias("body"),
    )
