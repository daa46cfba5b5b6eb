"""Schemas for the marketplace feeds, and order status constants."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from snapfold.sources.documents import DocumentSchema, json_field

# Order statuses as they appear in the source data, in lifecycle order.
ORDER_STAGES = (
    "PRE-ORDER",
    "IN-PROCESSING",
    "PAID",
    "PARTIALLY-BILLED",
    "BILLED",
    "PARTIALLY-SENT",
    "SENT",
    "PARTIALLY-DELIVERED",
    "DELIVERED",
    "CANCELED",
)
FINAL_STATUSES = ("DELIVERED", "CANCELED")
PAYMENT_STATUSES = ("PRE-ORDER", "PAID", "CANCELED")
SHIPMENT_STAGES = ("BILLED", "SENT", "DELIVERED")

# Order document fields, each given as the column name followed by the source JSON key.
ITEM_SCHEMA = StructType(
    [
        json_field("item_name", "nom_item"),
        json_field("offer_id", "cod_ofrt_ineo_requ"),
        json_field("list_price", "vlr_oril", DoubleType()),
        json_field("sale_price", "vlr_prod", DoubleType()),
        json_field("offer_discount", "vlr_prod_ofrt_desc", DoubleType()),
        json_field("quantity", "qtd_item_pedi", LongType()),
        json_field("seller_id", "idt_venr"),
        json_field("seller_name", "nom_venr"),
        json_field("seller_sku", "idt_vrne_venr"),
        json_field("variant_id", "cod_vrne_prod"),
    ]
)
SHIPMENT_LINE_SCHEMA = StructType(
    [
        json_field("variant_id", "cod_prod"),
        json_field("seller_sku", "cod_prod_venr"),
        json_field("quantity", "qtd_prod", LongType()),
        json_field("line_status", "stat_entg"),
    ]
)
SHIPMENT_SCHEMA = StructType(
    [
        json_field("delivery_type", "cod_tipo_entg"),
        json_field("seller_id", "cod_venr"),
        json_field("receipt_at", "dat_emis_cpvt"),
        json_field("shipment_status", "nom_stat_entg"),
        json_field("lines", "list_item_envo", ArrayType(SHIPMENT_LINE_SCHEMA)),
    ]
)


def build_order_struct(
    item: StructType = ITEM_SCHEMA, shipment: StructType = SHIPMENT_SCHEMA
) -> StructType:
    """Build the order snapshot schema. Pass an extended item or shipment to read more fields.

    Timestamps are kept as strings to preserve their source format.
    """
    fields = [
        json_field("order_id", "txt_detl_idt_pedi_pgto"),
        json_field("customer_id", "cod_idef_clie"),
        json_field("created_at", "dat_hor_tran"),
        json_field("updated_at", "dat_atui"),
        json_field("payment_status", "stat_pgto"),
        json_field("order_status", "stat_pedi"),
        json_field("items", "list_item_pedi", ArrayType(item)),
        json_field("shipments", "list_envo", ArrayType(shipment)),
    ]
    return StructType(fields)


ORDER_SCHEMA = DocumentSchema(
    build_order_struct(), key="order_id", date_name="dt_processamento"
)

# Some producers include a shipment dispatch time, in a field that the base order schema omits.
_DISPATCH_FIELD = json_field(
    "dispatch",
    "objt_des_stat_rtmt",
    StructType([json_field("dispatched_at", "dat_envo_rtmt")]),
)
DISPATCH_SCHEMA = ORDER_SCHEMA.widened_to(
    build_order_struct(shipment=StructType([*SHIPMENT_SCHEMA, _DISPATCH_FIELD]))
)

OFFER_SCHEMA = DocumentSchema(
    StructType(
        [
            StructField("snapshot_id", LongType()),
            StructField("arrived_at", TimestampType()),
            StructField("offer_id", StringType()),
            StructField("updated_at", StringType()),
            StructField("seller_id", StringType()),
            StructField("seller_sku", StringType()),
            StructField("variant_id", StringType()),
            StructField("item_name", StringType()),
            StructField("list_price", DoubleType()),
            StructField("sale_price", DoubleType()),
            StructField("offer_discount", DoubleType()),
        ]
    ),
    key="offer_id",
    non_finite_numbers=True,
)

EVENT_SCHEMA = DocumentSchema(
    StructType(
        [
            StructField("event_id", LongType()),
            StructField("ts", TimestampNTZType()),
            StructField("user_id", LongType()),
            StructField("event_type", StringType()),
            StructField("value", DoubleType()),
            StructField("props", StringType()),
        ]
    ),
    key="user_id",
    non_finite_numbers=True,
)
