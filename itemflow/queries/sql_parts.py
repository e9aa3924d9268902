"""DuckDB SQL fragments shared across queries."""

VALUES = "name, image, status, created_at, updated_at"
ITEM = f"item_id, {VALUES}"
IS_COMPLETE = " AND ".join(f"{column} IS NOT NULL" for column in ITEM.split(", "))
LOCAL_TIMESTAMP_TEXT = "strftime(ts + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S')"
LOCAL_DAY = "CAST(ts + INTERVAL 8 HOUR AS DATE)"
STATUS_CLASS = "CASE WHEN status IN ('undetermined', 'normal', 'fault') THEN status ELSE 'other' END"
IS_STORED = "item_id IN (SELECT item_id FROM stored_items)"
NEWEST_FIRST = "ORDER BY updated_at DESC NULLS LAST, item_id"

DISTINCT_UPDATES = "(SELECT DISTINCT * FROM status_updates)"
STORED_UPDATES = f"(SELECT DISTINCT * FROM status_updates WHERE {IS_STORED})"
ARRIVAL_WINDOW = "(PARTITION BY item_id ORDER BY seq)"
EVENT_TIME_WINDOW = "(PARTITION BY item_id ORDER BY ts, seq)"


def latest_per_key(log: str) -> str:
    """Build a subquery that selects the row with the highest ``seq`` for each non-null ``item_id``."""
    return f"""(
        SELECT * FROM {log} WHERE item_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY seq DESC) = 1
    )"""


def apply_updates(items: str, updates: str) -> str:
    """Build a subquery that applies the latest status update to each item."""
    return f"""(
        SELECT item_id, name, image, coalesce(u.status, i.status) AS status, created_at,
               coalesce({LOCAL_TIMESTAMP_TEXT}, i.updated_at) AS updated_at
        FROM {items} i LEFT JOIN {latest_per_key(updates)} u USING (item_id)
    )"""


def with_json_document(relation: str, json_col: str) -> str:
    """Build a subquery that parses ``json_col`` into a ``doc`` column.

    ``doc`` is null unless the value is a JSON object with no duplicate keys at any depth.
    """
    return f"""(
        SELECT * EXCLUDE (parsed),
               CASE WHEN json_type(parsed) = 'OBJECT'
                     AND (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(parsed))
                    THEN parsed END AS doc
        FROM (SELECT *, CAST(CASE WHEN json_valid({json_col}) THEN {json_col} ELSE 'null' END AS JSON) AS parsed FROM {relation})
    )"""


def validate_bodies(requests: str, fields: str, optional: str = "") -> str:
    """Build a subquery that adds validation ``errors`` and extracts the fields of valid bodies as strings."""

    def build_error_expr(field: str) -> str:
        type_expr = f"json_type(doc, '$.{field}')"
        missing_clause = (
            ""
            if field == optional
            else f"WHEN {type_expr} IS NULL THEN '{field}:missing'"
        )
        return f"""CASE {missing_clause} WHEN {type_expr} = 'NULL' THEN '{field}:null'
                        WHEN {type_expr} IN ('OBJECT', 'ARRAY') THEN '{field}:type' END"""

    names = fields.split(", ")
    field_exprs = ", ".join(
        f"if(errors = '', json_extract_string(doc, '$.{name}'), NULL) AS {name}"
        for name in names
    )
    return f"""(
        SELECT *, {field_exprs}
        FROM (
            SELECT *, CASE WHEN doc IS NULL THEN 'body:malformed'
                           ELSE concat_ws(',', {", ".join(map(build_error_expr, names))}) END AS errors
            FROM {with_json_document(requests, "body")}
        )
    )"""


def deterministic_id(namespace: str) -> str:
    """Build an expression that derives an ID from ``namespace`` and ``seq`` for records without one."""
    uuid_regex_args = r"'(.{8})(.{4})(.{4})(.{4})(.{12})', '\1-\2-\3-\4-\5'"
    return f"regexp_replace(md5('{namespace}:' || seq), {uuid_regex_args})"


CURRENT_ITEMS = apply_updates("stored_items", "status_updates")
