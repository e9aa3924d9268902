"""Generate a small synthetic dataset of edge cases for the tests.

One hot key accounts for a third of each log, one row is heavily duplicated, timestamps fall on
reporting boundaries, and strings are deliberately padded, empty, visually similar or malformed.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from itemflow.schemas import ITEM_COLUMNS

HOT_KEY = "1"
STORED_ITEM_IDS = [
    HOT_KEY,
    "01",
    "1 ",
    "1.0",
    "",
    "a",
    "A",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f552",
    "k" * 300,
]
STORED_ITEM_IDS += [str(number) for number in range(2, 140)]
UNKNOWN_ITEM_IDS = ["001", "new-1", "new-2", "new-3", "never"]
NAMES = [
    None,
    "",
    " ",
    "fan",
    "fan",
    "fan",
    "Fan",
    "pump",
    'say "hi"\\',
    "two\nlines\r\t",
    "\u2028",
    "null",
]
STATUSES = (
    ["fault"] * 6
    + ["normal"] * 5
    + ["undetermined"] * 2
    + ["Fault", " normal ", "\tfault", "3", "", "null"]
)
TIMESTAMP_STRINGS = [
    *["2023-05-01 10:00:00"] * 4,
    *[None, "", "soon", "\uff5e", "\U0001f552", "2023-05-01", "2023-05-01 10:00:00\n"],
    *[
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2023-13-01 00:00:00",
        "0000-01-01 00:00:00",
    ],
    *[
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 23:59:60",
    ],
    *["2024-03-10 02:30:00", "\uff12\uff10\uff12\uff13-05-01 10:00:00"],
]
# Period boundaries, local midnight, and New York's DST gap, both in UTC and in local time.
BASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 45),
    datetime(2024, 1, 20, 16),
    datetime(2024, 2, 15),
    datetime(2024, 3, 1),
    datetime(2024, 3, 9, 18),
    datetime(2024, 3, 10, 2),
    datetime(2024, 3, 31, 23, 45),
]
OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1, 600, 900, 1800, 3600, 5400, 86_400)
]
INVALID_JSON_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"fault"',
    "[]",
    '[{"status":"fault"}]',
    '{"status":"fau',
    "{'status':'x'}",
]
INVALID_JSON_BODIES += [
    '{"status":"a","status":"b"}',
    '{"status":"a","x":{"y":1,"y":2}}',
    '{"status":"a"} x',
    "{}{}",
    "{}]",
]
INVALID_PUT_ENTRIES = [
    None,
    3,
    [],
    {},
    {"PutRequest": {}},
    {"PutRequest": {"Item": []}},
    {"DeleteRequest": {}},
]
PATHS = [
    "/",
    "/api/v1/items",
    "/api/v1/items//",
    "/api/v1/items/1/",
    "/API/v1/items/1",
    "/x/api/v1/items/1",
]
SORT_ARGUMENTS = [None, "", " ", "ascend", "descend", "ASCEND", "asc"]

_TEXT = pa.string()
_NUMBER = pa.int64()
_CLOCK = pa.timestamp("us")
_ITEM = dict.fromkeys(ITEM_COLUMNS, _TEXT)
_PARAMS = pa.struct(dict.fromkeys(["created_at", "updated_at", "q"], _TEXT))
ARROW_SCHEMAS = {
    "stored_items": _ITEM,
    "staged_items": _ITEM,
    "bulk_files": {"file_path": _TEXT, "file_text": _TEXT},
    "bulk_arrivals": {"seq": _NUMBER, "ts": _CLOCK, "file_path": _TEXT},
    "item_puts": {"seq": _NUMBER, "ts": _CLOCK, **_ITEM},
    "status_updates": {"seq": _NUMBER, "item_id": _TEXT, "status": _TEXT, "ts": _CLOCK},
    "update_requests": {"seq": _NUMBER, "item_id": _TEXT, "ts": _CLOCK, "body": _TEXT},
    "create_requests": {"seq": _NUMBER, "ts": _CLOCK, "body": _TEXT},
    "fetch_requests": {"seq": _NUMBER, "item_id": _TEXT, "ts": _CLOCK},
    "gateway_requests": {
        **{
            "seq": _NUMBER,
            "ts": _CLOCK,
            "caller_id": _NUMBER,
            "http_method": _TEXT,
            "url_path": _TEXT,
        },
        **{"params": _PARAMS, "body": _TEXT},
    },
}


class _EdgeCaseGenerator(random.Random):
    def key(self) -> str:
        return self.choice(
            self.choice(
                [
                    [HOT_KEY],
                    STORED_ITEM_IDS[:14] + UNKNOWN_ITEM_IDS,
                    STORED_ITEM_IDS[:90] + UNKNOWN_ITEM_IDS,
                ]
            )
        )

    def clock(self) -> datetime:
        return (
            self.choice(BASE_TIMESTAMPS)
            + self.choice(OFFSETS)
            + timedelta(microseconds=self.choice([-1, 0, 0, 0, 1]))
        )

    def item(self, item_id: str | None) -> dict:
        image = self.choice(
            [
                None,
                "",
                "n/a",
                "n/a",
                "n/a",
                *(f"site/{self.randrange(110)}.jpg" for _ in range(7)),
            ]
        )
        status = self.choice([None, "undetermined", *STATUSES])
        return dict(
            zip(
                ITEM_COLUMNS,
                [
                    item_id,
                    self.choice(NAMES),
                    image,
                    status,
                    self.choice(TIMESTAMP_STRINGS),
                    self.choice(TIMESTAMP_STRINGS),
                ],
            )
        )

    def body(self, fields: dict) -> str | None:
        if self.random() < 0.15:
            return self.choice(INVALID_JSON_BODIES)
        fields = dict(fields, extra={"status": "inner"})
        for name in list(fields):
            if self.random() < 0.08:
                fields[name] = self.choice(
                    [None, {}, [], ["x"], 3, -7, 2.5, True, False]
                )
            elif self.random() < 0.04:
                fields[name.upper()] = fields.pop(name)
        return json.dumps(
            fields, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 2])
        )

    def update_body(self) -> str | None:
        return self.body({"status": self.choice(STATUSES)})

    def create_body(self) -> str | None:
        item = self.item(self.choice([None, self.key()]))
        return self.body(
            {name: value for name, value in item.items() if value is not None}
        )

    def entry(self):
        if self.random() < 0.15:
            return self.choice(INVALID_PUT_ENTRIES)
        item = {
            name: {"S": value}
            for name, value in self.item(self.key()).items()
            if value is not None
        }
        if self.random() < 0.3:
            attribute_value = self.choice(
                [
                    {"N": "5"},
                    {"s": "x"},
                    {"S": None},
                    {"S": 5},
                    "x",
                    None,
                    {"S": "kept", "N": "5"},
                ]
            )
            item[self.choice(["item_id", "name", "colour", "Item_Id"])] = (
                attribute_value
            )
        return {"PutRequest": {"Item": item}}

    def document(self) -> str:
        if self.random() < 0.25:
            edge_cases = [
                "{}",
                '{"asset-table":[]}',
                '{"asset-table":null}',
                '{"asset-table":[],"x":"[]"}',
                '{"a":[],"a":[]}',
            ]
            return self.choice(edge_cases * 3 + INVALID_JSON_BODIES[1:])
        table_names = self.choice(
            [["asset-table"]] * 3 + [["Asset-Table"], ["", "asset-table"], ["a/b=c"]]
        )
        tables = {
            name: [self.entry() for _ in range(self.randrange(14))]
            for name in table_names
        }
        return json.dumps(tables, indent=self.choice([None, 2]))

    def gateway_request(self) -> dict:
        method = self.choice(
            ["GET"] * 3 + ["PATCH"] * 3 + ["POST", "POST", "DELETE", "get"]
        )
        path = self.choice(
            [
                *[f"/api/v1/items/{self.key()}"] * 5,
                *["/api/v1/items/"] * 2,
                self.choice(PATHS),
            ]
        )
        params = {
            "created_at": self.choice(SORT_ARGUMENTS),
            "updated_at": self.choice(SORT_ARGUMENTS),
            "q": "x",
        }
        return {
            "caller_id": self.choice([None, 1, 1, 2]),
            "http_method": method,
            "url_path": path,
            "params": self.choice([None, params, params, params]),
            "body": self.create_body() if method == "POST" else self.update_body(),
        }

    def log(self, size: int, make_fields) -> list[dict]:
        rows = [
            {"seq": seq, "ts": self.clock(), **make_fields()}
            for seq in self.sample(range(-50, 1200), size)
        ]
        rows += self.choices(rows, k=size // 10) + [rows[0]] * (size // 4)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    stored = [generator.item(key) for key in STORED_ITEM_IDS]
    staged = [
        generator.choice([row, generator.item(row["item_id"])]) for row in stored[:100]
    ]
    return {
        "stored_items": stored,
        "staged_items": staged + [generator.item(key) for key in UNKNOWN_ITEM_IDS],
        "bulk_files": [
            {"file_path": f"load/batch-{index}.json", "file_text": generator.document()}
            for index in range(70)
        ],
        "item_puts": generator.log(
            120,
            lambda: generator.item(
                generator.choice([None, "new-1", *[generator.key()] * 6])
            ),
        ),
        "status_updates": generator.log(
            700,
            lambda: {"item_id": generator.key(), "status": generator.choice(STATUSES)},
        ),
        "update_requests": generator.log(
            250, lambda: {"item_id": generator.key(), "body": generator.update_body()}
        ),
        "create_requests": generator.log(
            250, lambda: {"body": generator.create_body()}
        ),
        "fetch_requests": generator.log(250, lambda: {"item_id": generator.key()}),
        "gateway_requests": generator.log(600, generator.gateway_request),
        "bulk_arrivals": generator.log(
            120, lambda: {"file_path": f"load/batch-{generator.randrange(75)}.json"}
        ),
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(ARROW_SCHEMAS[table_name])), path
    )


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder``, leaving unspecified tables empty."""
    for name in ARROW_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
