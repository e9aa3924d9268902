"""Load, validate, update, list and export large tables of keyed, status-tracked items with Spark."""

from itemflow.functions.clock import local_stamp
from itemflow.functions.status import status_code, status_name
from itemflow.operators.defaults import apply_defaults, assign_ids
from itemflow.operators.export import export_json
from itemflow.operators.listing import (
    list_items,
    sort_by_created_at,
    sort_by_updated_at,
)
from itemflow.operators.lookup import get_item, get_items
from itemflow.operators.mutations import (
    apply_status_updates,
    put_items,
    unmatched_updates,
    update_status,
)
from itemflow.operators.validation import (
    project_items,
    validate_items,
    validate_updates,
)
from itemflow.schemas import ITEM_COLUMNS, ITEM_SCHEMA
from itemflow.session import build_session
from itemflow.sources.item_table import ConstraintError, scan_items, write_items
from itemflow.sources.seed_files import load_put_requests
from itemflow.streaming.items import stream_status_updates

__all__ = [
    "ITEM_COLUMNS",
    "ITEM_SCHEMA",
    "ConstraintError",
    "apply_defaults",
    "apply_status_updates",
    "assign_ids",
    "build_session",
    "export_json",
    "get_item",
    "get_items",
    "list_items",
    "load_put_requests",
    "local_stamp",
    "project_items",
    "put_items",
    "scan_items",
    "sort_by_created_at",
    "sort_by_updated_at",
    "status_code",
    "status_name",
    "stream_status_updates",
    "unmatched_updates",
    "update_status",
    "validate_items",
    "validate_updates",
    "write_items",
]
