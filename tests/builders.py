"""Test data builders. All orders, customers and sellers are synthetic."""

import json
import os
from datetime import date, datetime, timezone
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from snapfold.models.orders import OrderModel
from snapfold.process import Pipeline
from snapfold.schemas import ORDER_SCHEMA
from snapfold.sources.feeds import SNAPSHOT_SCHEMA

PROCESSING_DATE = date(2024, 7, 15)

_landing_seconds = count(1_700_000_000)


def make_timestamp(hour: float, day: int = 1) -> str:
    """Build an ISO 8601 UTC timestamp in March 2024."""
    return f"2024-03-{day:02d}T{int(hour):02d}:{int(hour % 1 * 60):02d}:00.000Z"


def parse_utc(timestamp: str) -> datetime:
    """Parse an ISO 8601 timestamp to a naive UTC datetime, matching ``collect_sorted_rows``."""
    return (
        datetime.fromisoformat(timestamp).astimezone(timezone.utc).replace(tzinfo=None)
    )


def item(variant: str = "v1", **overrides) -> dict:
    """Build an order item, by default sold by seller s1 for 10.00."""
    return {
        "item_name": f"Kettle {variant}",
        "offer_id": f"offer-{variant}",
        "list_price": 12.5,
        "sale_price": 10.0,
        "offer_discount": 0.0,
        "quantity": 1,
        "seller_id": "s1",
        "seller_name": "First Shop",
        "seller_sku": f"sku-{variant}",
        "variant_id": variant,
        **overrides,
    }


def shipment(status: str = "SENT", **overrides) -> dict:
    """Build a shipment, by default with one unit of variant v1."""
    line = {
        "variant_id": "v1",
        "seller_sku": "sku-v1",
        "quantity": 1,
        "line_status": status,
    }
    return {
        "delivery_type": "road",
        "seller_id": "s1",
        "receipt_at": None,
        "shipment_status": status,
        "lines": [line],
        **overrides,
    }


def order(
    order_id: str | None = "A", updated_at: str | None = make_timestamp(10), **overrides
) -> dict:
    """Build an order snapshot, by default paid and with one item."""
    return {
        "order_id": order_id,
        "customer_id": "c1",
        "created_at": make_timestamp(9),
        "updated_at": updated_at,
        "payment_status": "PAID",
        "order_status": "PAID",
        "items": [item()],
        "shipments": [],
        **overrides,
    }


def snapshots(spark: SparkSession, *orders: dict, first_id: int = 1) -> DataFrame:
    """Build a DataFrame of parsed snapshots, with a sequential ``snapshot_id`` where none is set."""
    arrived_at = datetime(2024, 4, 1, tzinfo=timezone.utc)
    rows = [
        {"snapshot_id": snapshot_id, "arrived_at": arrived_at, **record}
        for snapshot_id, record in enumerate(orders, first_id)
    ]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def in_json(value, data_type: DataType = ORDER_SCHEMA.fields):
    """Recursively rename fields to their source JSON names, leaving undeclared fields unchanged."""
    if isinstance(value, list) and isinstance(data_type, ArrayType):
        return [in_json(element, data_type.elementType) for element in value]
    if not (isinstance(value, dict) and isinstance(data_type, StructType)):
        return value
    renamed = {
        name: member for name, member in value.items() if name not in data_type.names
    }
    for field in data_type:
        if field.name in value:
            renamed[field.metadata["json_name"]] = in_json(
                value[field.name], field.dataType
            )
    return renamed


def body(*orders: dict, indent: int | None = 2) -> str:
    """Serialize orders to JSON: an object for a single order, otherwise an array."""
    documents = [in_json(record) for record in orders]
    return json.dumps(documents[0] if len(documents) == 1 else documents, indent=indent)


def write_input_files(root: Path, files: dict[str, str | bytes]) -> None:
    """Write each file atomically under ``root``, with strictly increasing modification times."""
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        staging_path = path.with_name(f".{path.name}")
        staging_path.write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
        os.utime(staging_path, (0, next(_landing_seconds)))
        staging_path.rename(path)


def make_order_pipeline(root: Path, **overrides) -> Pipeline:
    """Build the orders pipeline with ``root`` as its data root."""
    defaults = {"name": "orders", "schema": ORDER_SCHEMA, "model": OrderModel()}
    return Pipeline(
        data_root=str(root),
        **{**defaults, "processing_date": PROCESSING_DATE, **overrides},
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map every file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
