"""Schemas for the item table and its input files and logs.

The library never infers schemas. In every log, ``seq`` is the arrival order, rows with the
same ``seq`` are redelivered duplicates, and ``ts`` is the UTC event time of the request.
"""

ITEM_COLUMNS = ("item_id", "name", "image", "status", "created_at", "updated_at")
VALUE_COLUMNS = ITEM_COLUMNS[1:]
# A bulk load sorts before a request with the same seq.
WRITE_ORDER = ("seq", "is_request")

ITEM_SCHEMA = ", ".join(f"{column} string" for column in ITEM_COLUMNS)
SEED_FILE_SCHEMA = "file_path string, file_text string"
SEED_ARRIVAL_SCHEMA = "seq bigint, ts timestamp_ntz, file_path string"
PUT_SCHEMA = f"seq bigint, ts timestamp_ntz, {ITEM_SCHEMA}"
STATUS_UPDATE_SCHEMA = "seq bigint, item_id string, status string, ts timestamp_ntz"
UPDATE_REQUEST_SCHEMA = "seq bigint, item_id string, ts timestamp_ntz, body string"
CREATE_REQUEST_SCHEMA = "seq bigint, ts timestamp_ntz, body string"
FETCH_REQUEST_SCHEMA = "seq bigint, item_id string, ts timestamp_ntz"
GATEWAY_REQUEST_SCHEMA = (
    "seq bigint, ts timestamp_ntz, caller_id bigint, http_method string, url_path string, "
    "params struct<created_at: string, updated_at: string, q: string>, body string"
)

TABLE_SCHEMAS = {
    "stored_items": ITEM_SCHEMA,
    "staged_items": ITEM_SCHEMA,
    "bulk_files": SEED_FILE_SCHEMA,
    "bulk_arrivals": SEED_ARRIVAL_SCHEMA,
    "item_puts": PUT_SCHEMA,
    "status_updates": STATUS_UPDATE_SCHEMA,
    "update_requests": UPDATE_REQUEST_SCHEMA,
    "create_requests": CREATE_REQUEST_SCHEMA,
    "fetch_requests": FETCH_REQUEST_SCHEMA,
    "gateway_requests": GATEWAY_REQUEST_SCHEMA,
}
