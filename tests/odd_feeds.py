"""Synthetic feeds with ties, corrupt data and skew (a third of the rows share one order ID)."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapfold.schemas import (
    EVENT_SCHEMA,
    OFFER_SCHEMA,
    ORDER_STAGES,
    PAYMENT_STATUSES,
    SHIPMENT_STAGES,
)
from snapfold.sources.feeds import (
    ARCHIVE_LINE_SCHEMA,
    ARCHIVED_FILE_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from snapfold.sources.intake import LANDED_FILE_SCHEMA
from tests.builders import in_json

_DAYS = [
    (2023, 12, 20),
    (2024, 3, 31),
    (2024, 4, 1),
    (2024, 5, 1),
    (2024, 6, 3),
    (2024, 6, 24),
]
_SECONDS = [
    0,
    0,
    1e-6,
    600,
    600.000001,
    1_800,
    3_600,
    3_600.5,
    86_399.999999,
    86_400,
    900_000,
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2024-02-30T10:00:00Z",
    "2024-03-01T24:00:00Z",
    "2024-03-01T10:00:00",
    "2024-03-01T10:00:00Z\n",
    "2024-03-01T10:00:00.1234567Z",
]
_PRICES = [10.0, 10.0, 19.99, 1.005, 0.125, -2.675, 0.0, -0.0, 75_000.5]
_NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
_NAMES = ["Café", "Café", "café ", 'a "b"\nc\\', "\U0001f381", "～", ""]
_INVALID_BODIES = [
    "",
    " \n",
    "[]",
    "{}",
    "null",
    "7",
    "[1]",
    "[null]",
    '["{}"]',
    "{'a': 1}",
    "<a/>",
]
_NON_MATCHING_PATHS = [
    "input/held/{}.json",
    "input/{}.JSON",
    "input/{}.json.tmp",
    "../input/{}.json",
]


class _FeedGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ids = self.random.sample(range(-500, 5_000), 3_000)

    def pick(self, choices, null_rate: float = 0.06):
        return (
            None
            if self.random.random() < null_rate
            else self.random.choice(list(choices))
        )

    def named(self, prefix: str, count: int) -> str | None:
        return self.pick(
            [f"{prefix}{index}" for index in range(count)] + [f"{prefix}0", ""]
        )

    def instant(self) -> datetime:
        day = datetime(*self.random.choice(_DAYS), tzinfo=timezone.utc)
        return day + timedelta(seconds=self.random.choice(_SECONDS))

    def time(self) -> str | None:
        if self.random.random() < 0.1:
            return self.random.choice(_INVALID_TIMESTAMPS)
        tz = timezone(timedelta(minutes=self.random.choice([0, 0, -180, 330])))
        return self.instant().astimezone(tz).isoformat().replace("+00:00", "Z")

    def several(self, factory) -> list | None:
        size = self.pick([0, 1, 1, 1, 2, 3, 9])
        return None if size is None else [self.pick([factory()]) for _ in range(size)]

    def item(self, prices: list[float]) -> dict:
        variant_id = self.named("v", 6)
        return {
            "item_name": self.pick(_NAMES),
            "offer_id": self.named("f", 2),
            "list_price": self.pick(prices),
            "sale_price": self.pick(prices),
            "offer_discount": self.pick([0.0, -0.0]),
            "quantity": self.pick([1, 1, 2, 0, -1]),
            "seller_id": self.named("s", 3),
            "seller_name": self.pick(_NAMES),
            "seller_sku": self.pick([variant_id] * 200 + ["moved"]),
            "variant_id": variant_id,
        }

    def line(self) -> dict:
        variant_id = self.named("v", 6)
        return {
            "variant_id": variant_id,
            "seller_sku": variant_id,
            "quantity": self.pick([1, 2]),
            "line_status": self.pick(SHIPMENT_STAGES),
        }

    def shipment(self) -> dict:
        return {
            "delivery_type": self.pick(["air", "road"]),
            "seller_id": self.named("s", 3),
            "receipt_at": self.time(),
            "shipment_status": self.pick([*SHIPMENT_STAGES, "sent"]),
            "lines": self.several(self.line),
        }

    def order(self, order_count: int, prices: list[float]) -> dict:
        is_hot_key = self.random.random() < 1 / 3
        return {
            "order_id": (
                "hot"
                if is_hot_key
                else self.named(self.random.choice("oO"), order_count)
            ),
            "customer_id": self.named("c", 2),
            "created_at": self.time(),
            "updated_at": self.time(),
            "payment_status": self.pick([*PAYMENT_STATUSES, "paid"]),
            "order_status": self.pick([*ORDER_STAGES, "PAID", "PAID", "SENT ", ""]),
            "items": self.several(lambda: self.item(prices)),
            "shipments": self.several(self.shipment),
        }

    def received(self, payloads: list[dict]) -> list[dict]:
        """Assign IDs and arrival times, adding redelivered payloads and exact duplicate rows."""
        payloads = payloads + self.random.sample(payloads, len(payloads) // 10)
        rows = [
            {"snapshot_id": self.ids.pop(), "arrived_at": self.instant(), **payload}
            for payload in payloads
        ]
        return rows + self.random.sample(rows, len(rows) // 10)

    def document(self) -> dict:
        payload = self.order(20, _PRICES)
        for item in filter(None, payload["items"] or []):
            faults = [
                ("quantity", 2.0),
                ("sale_price", "9,90"),
                ("seller_sku", 1004),
                ("x", None),
            ]
            item.update(filter(None, [self.pick(faults, 0.9)]))
        for shipment in filter(None, payload["shipments"] or []):
            dispatch = {"dat_envo_rtmt": self.time()}
            variants = [
                dispatch,
                dispatch,
                [dispatch],
                json.dumps(dispatch),
                {"dat_envo_rtmt": 5},
            ]
            shipment["objt_des_stat_rtmt"] = self.pick(variants)
            for line in filter(None, shipment["lines"] or []):
                line.update(self.pick([{"note": {"by": "hand"}}], 0.9) or {})
        faults = [
            {"shipments": "none"},
            {"items": [1]},
            {"items": {}},
            {"STAT_PEDI": "x"},
        ]
        return in_json({**payload, **(self.pick(faults, 0.9) or {})})

    def body(self, indent: int | None) -> str:
        documents = [self.document() for _ in range(self.random.choice([1, 1, 1, 3]))]
        text = json.dumps(
            documents if len(documents) > 1 else documents[0],
            indent=indent,
            ensure_ascii=self.random.random() < 0.5,
        )
        invalid_bodies = [
            text[:-2],
            text + text,
            text + " x",
            self.random.choice(_INVALID_BODIES),
        ]
        return (
            self.random.choice(invalid_bodies) if self.random.random() < 0.15 else text
        )


def _make_faulty_archive_records(files: list[dict]) -> list[dict]:
    """Build archive records for ``files``, cycling through the fault scenarios."""
    records = []
    for index, file in enumerate(files):
        faults = [
            [{}],
            [],
            [{}, {}],
            [{"body": None}],
            [{}, {"body": file["body"] + " "}],
        ]
        faults += [
            [{"file_path": None}] * 2,
            [{"file_path": file["file_path"].upper()}],
        ]
        faults += [[{"arrived_at": file["arrived_at"] + timedelta(microseconds=1)}]]
        records += [file | fault for fault in faults[index % len(faults)]]
    return [record | {"record_id": index} for index, record in enumerate(records)]


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate the rows for every feed, keyed by feed name."""
    gen = _FeedGenerator(seed)
    prices = _PRICES + _NON_FINITE_VALUES
    history = gen.received([gen.order(70, prices) for _ in range(700)])
    updates = gen.received([gen.order(90, prices) for _ in range(150)]) + history[-20:]
    bodies = [
        gen.body(2).replace("\n", gen.pick(["\n", "\r\n"], 0)) for _ in range(150)
    ]
    path_templates = ["input/{} +%é.json"] * 20 + _NON_MATCHING_PATHS
    lines = [gen.body(None) for _ in range(100)]
    files = [
        {
            "file_id": gen.ids.pop(),
            "file_path": gen.pick(path_templates, 0).format(index),
            "arrived_at": gen.instant(),
            "body": text,
        }
        for index, text in enumerate(bodies + bodies[:10] + _INVALID_BODIES)
    ]
    return {
        "order_snapshots": history,
        "order_updates": updates,
        "order_files": files,
        "archived_files": _make_faulty_archive_records(files),
        "archive_lines": [
            {
                "line_id": gen.ids.pop(),
                "archive_file": f"raw/{index // 3}.json",
                "body": text,
            }
            for index, text in enumerate(lines + lines[:15])
        ],
        "offer_snapshots": gen.received(
            [{**gen.item(prices), "updated_at": gen.time()} for _ in range(200)]
        ),
        "events": [
            {
                "event_id": gen.random.randrange(4),
                "ts": gen.pick(
                    [datetime(2024, 1, 1, microsecond=n) for n in (1, 2)], 0.3
                ),
                "user_id": gen.pick(range(40)),
                "event_type": gen.pick(["view", ""], 0.3),
                "value": gen.pick(prices, 0.2),
                "props": gen.pick(['{"k": 1}', "{"], 0.3),
            }
            for _ in range(200)
        ],
    }


def write_feeds(out_dir: Path, feeds: dict[str, list[dict]]) -> str:
    """Write each feed to Parquet, leaving omitted feeds empty. Requires an active SparkSession."""
    schemas = {
        "order_snapshots": SNAPSHOT_SCHEMA,
        "order_updates": SNAPSHOT_SCHEMA,
        "order_files": StructType.fromDDL(LANDED_FILE_SCHEMA),
        "archived_files": StructType.fromDDL(ARCHIVED_FILE_SCHEMA),
        "archive_lines": StructType.fromDDL(ARCHIVE_LINE_SCHEMA),
        "offer_snapshots": OFFER_SCHEMA.in_tables,
        "events": EVENT_SCHEMA.in_tables,
    }
    for name, schema in schemas.items():
        table = pa.Table.from_pylist(feeds.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, out_dir / f"{name}.parquet")
    return str(out_dir)
