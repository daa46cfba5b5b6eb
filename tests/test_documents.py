"""Tests for parsing JSON bodies with declared, extended and inferred schemas."""

import json
import random
import re

from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from snapfold.analytics.fields import infer_field_types, line_shapes, undeclared_fields
from snapfold.schemas import DISPATCH_SCHEMA, ORDER_SCHEMA
from snapfold.sources.documents import (
    get_accepted_documents,
    explode_documents,
    get_rejected_records,
    parse_bodies,
)
from snapfold.sources.inferred import select_fields_as_strings, read_inferred
from snapfold.sources.repair import repair_numbers
from tests.builders import make_timestamp, body, item, order, shipment, snapshots
from tests.comparison import assert_same_rows, collect_sorted_rows


def create_bodies_df(spark, *texts: str):
    return spark.createDataFrame(list(enumerate(texts)), "arrived_at int, body string")


def test_orders_round_trip_through_json(spark):
    unusual_name = 'Café "big"\n\\ \U0001f381 ' + "x" * 3_000
    items = [item(item_name=unusual_name), None]
    orders = [
        order("A", items=items, shipments=[None, shipment(lines=[None])]),
        order(
            "", None, items=None, shipments=[shipment(lines=None), shipment(lines=[])]
        ),
    ]
    expected_df = snapshots(spark, *orders).drop("snapshot_id", "arrived_at")
    for texts in (
        [body(*orders)],
        [body(document).replace("\n", "\r\n") for document in orders],
    ):
        accepted_df = get_accepted_documents(
            parse_bodies(create_bodies_df(spark, *texts), ORDER_SCHEMA)
        )
        assert accepted_df.schema == ORDER_SCHEMA.in_tables
        assert_same_rows(accepted_df, expected_df)


def test_missing_fields_are_null_and_string_fields_keep_non_strings_as_json(spark):
    text = body(
        {"order_id": 1004, "customer_id": True, "order_status": {"a": [1]}, "extra": 1}
    )
    accepted_df = get_accepted_documents(
        parse_bodies(create_bodies_df(spark, text), ORDER_SCHEMA)
    )
    assert collect_sorted_rows(accepted_df) == [
        ("1004", "true", None, None, None, '{"a":[1]}', None, None)
    ]


def test_each_document_in_array_gets_first_matching_rejection_reason(spark):
    # Synthetic documents with deliberate schema violations.
    cases = [
        (order(items=[item(sale_price=10, quantity=2**63 - 1)]), None),
        (order(items=[item(quantity=2.0)]), "wrong_type"),
        (order(items=[item(quantity=2**63)]), "wrong_type"),
        (order(items=[item(sale_price="NaN")]), "wrong_type"),
        (order(items=[item(offer_discount="")]), "wrong_type"),
        (order(items=["v1"]), "wrong_type"),
        (order(shipments={}), "wrong_type"),
        (order(shipments=[shipment(lines=[{"quantity": True}])]), "wrong_type"),
        (order(None, items=7), "wrong_type"),
        (order(None), "no_key"),
        ({"TXT_DETL_IDT_PEDI_PGTO": "A"}, "no_key"),
    ]
    parsed_df = parse_bodies(
        create_bodies_df(spark, body(*[case for case, _ in cases])), ORDER_SCHEMA
    )
    reasons = dict(
        collect_sorted_rows(explode_documents(parsed_df).select("doc_index", "reason"))
    )
    assert reasons == {index: reason for index, (_, reason) in enumerate(cases)}


def test_price_overflows_to_infinity_but_infinity_string_is_rejected(spark):
    orders = [
        order(items=[item(item_name="Infinity_", sale_price=p)])
        for p in (-7.5, "Infinity")
    ]
    parsed_df = parse_bodies(
        create_bodies_df(spark, body(*orders).replace("7.5", "1e999")), ORDER_SCHEMA
    )
    accepted_df = get_accepted_documents(parsed_df).selectExpr(
        "items[0].item_name", "items[0].sale_price"
    )
    assert collect_sorted_rows(accepted_df) == [("Infinity_", float("-inf"))]


def matches_data_type(value, data_type) -> bool:
    if value is None:
        return True
    if isinstance(data_type, StructType):
        field_matches = (
            matches_data_type(value.get(field.name), field.dataType)
            for field in data_type
        )
        return isinstance(value, dict) and all(field_matches)
    if isinstance(data_type, ArrayType):
        return isinstance(value, list) and all(
            matches_data_type(element, data_type.elementType) for element in value
        )
    if isinstance(data_type, LongType):
        return type(value) is int and -(2**63) <= value < 2**63
    return not isinstance(data_type, DoubleType) or type(value) in (int, float)


def get_expected_rejection_reasons(text: str) -> list[str | None]:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return ["malformed"]
    documents = value if isinstance(value, list) else [value]
    if not all(isinstance(document, dict) for document in documents):
        return ["malformed"]

    def get_rejection_reason(document: dict) -> str | None:
        if not matches_data_type(document, ORDER_SCHEMA.in_json):
            return "wrong_type"
        return "no_key" if document.get("txt_detl_idt_pedi_pgto") is None else None

    return [get_rejection_reason(document) for document in documents]


def test_rejection_reasons_for_fuzzed_bodies_match_python_reference(spark):
    # Fuzz valid bodies by inserting these fragments or substituting them for tokens.
    fragments = [
        *'{}[],:"\\ \t\f\x00\ufeff',
        "",
        "null",
        "true",
        "NaN",
        "-Infinity",
        "[]",
        "{}",
    ]
    fragments += ["[[]]", "[null]"]
    fragments += [
        "-0",
        "1.",
        "+1",
        "01",
        "1e2",
        "1e999",
        "9" * 19,
        '""',
        '"1"',
        '"\\u12"',
        "/**/",
    ]
    valid_order = order(items=[item(), None], shipments=[shipment()])
    rng, texts = random.Random(0), []
    for _ in range(20_000):
        tokens = re.findall(
            r'"[^"]*"|[\w.]+|\S', body(*[valid_order] * rng.choice([1, 1, 2]))
        )
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.choice([0, len(tokens), *rng.sample(range(len(tokens)), 8)])
            tokens[position : position + rng.choice([0, 1, 1])] = [
                rng.choice(fragments)
            ]
        texts.append("".join(tokens))

    actual_df = explode_documents(
        parse_bodies(create_bodies_df(spark, *texts), ORDER_SCHEMA)
    )
    assert set(
        collect_sorted_rows(actual_df.select("body", "doc_index", "reason"))
    ) == {
        (text, *indexed_reason)
        for text in texts
        for indexed_reason in enumerate(get_expected_rejection_reasons(text))
    }


def test_invalid_body_is_rejected_once_with_original_text(spark):
    mixed = body(order(None), order(), order(None))
    truncated = body(order())[:-5]
    parsed_df = parse_bodies(
        create_bodies_df(spark, mixed, truncated, "[]", body(order())), ORDER_SCHEMA
    )
    assert collect_sorted_rows(get_rejected_records(parsed_df)) == [
        (0, mixed, ((0, "no_key"), (2, "no_key"))),
        (1, truncated, ((0, "malformed"),)),
    ]


def test_only_rejects_with_unambiguous_numbers_are_repaired(spark):
    def make_order(quantity, price, **overrides) -> dict:
        items = [item(quantity=quantity, sale_price=price, list_price=None), None]
        return order(
            items=items,
            shipments=[shipment(lines=[{"quantity": quantity}])],
            **overrides,
        )

    repairable = [
        make_order("2", 12.9),
        make_order(2.0, "12,90"),
        make_order(2, "12.9"),
    ]
    unrepairable = [
        make_order(1.5, 12.9),
        make_order("2,000", 12.9),
        make_order(2, "1,299"),
        make_order(2, ""),
    ]
    others = [
        make_order(2, 12.9),
        make_order("2", 12.9, order_id=None),
        order(items="none"),
    ]
    texts = [body(*repairable, *unrepairable, *others), "{"]
    rejected_df = get_rejected_records(
        parse_bodies(create_bodies_df(spark, *texts), ORDER_SCHEMA)
    )
    expected_df = snapshots(spark, *[make_order(2, 12.9)] * 3, first_id=0).drop(
        "arrived_at"
    )
    assert_same_rows(
        repair_numbers(rejected_df, ORDER_SCHEMA, keep=["doc_index"]), expected_df
    )


def test_extended_schema_reads_extra_fields_but_accepts_same_documents(spark):
    def make_dispatch_body(order_id, dispatch, **overrides):
        return body(
            order(
                order_id, shipments=[shipment(objt_des_stat_rtmt=dispatch)], **overrides
            )
        )

    texts = [
        make_dispatch_body("fits", {"dat_envo_rtmt": make_timestamp(12)}),
        make_dispatch_body("other shape", [make_timestamp(12)]),
        make_dispatch_body(
            "rejected", {"dat_envo_rtmt": make_timestamp(12)}, items="none"
        ),
    ]
    accepted_df = get_accepted_documents(
        parse_bodies(create_bodies_df(spark, *texts), DISPATCH_SCHEMA)
    )
    shipments_df = accepted_df.select(
        "order_id", "shipments.seller_id", "shipments.dispatch"
    )
    assert collect_sorted_rows(shipments_df) == [
        ("fits", ("s1",), ((make_timestamp(12),),)),
        ("other shape", ("s1",), (None,)),
    ]


def test_undeclared_fields_are_counted_once_per_accepted_document(spark):
    repeated = order(items=[item(gift=None), item(gift={"wrap": True})])
    nested = order(shipments=[shipment(lines=[{"box": 1}])], channel="app")
    texts = [
        body(repeated, repeated),
        body(nested),
        body(order(None, lost=1)),
        body(repeated),
    ]
    assert collect_sorted_rows(
        undeclared_fields(create_bodies_df(spark, *texts), ORDER_SCHEMA)
    ) == [
        ("channel", 1, 1, 1),
        ("list_envo.list_item_envo.box", 1, 1, 1),
        ("list_item_pedi.gift", 3, 0, 3),
    ]


def test_infers_narrowest_common_type_per_field(spark):
    lines = [
        {
            "int": 1,
            "Int": "",
            "mixed": 1,
            "huge": 2**63,
            "flag": True,
            "both": {"hidden": 1},
        },
        {"int": [2, [3]], "mixed": 1.0, "flag": None, "both": 5, "clash": [1, True]},
        {
            "a": [{"b": {"c": 1}}, {"b": [{"c": 2}]}],
            "nothing": None,
            "empty": [],
            "bare": {},
        },
    ]
    # The last three lines are deliberately not single valid JSON objects and should be ignored.
    texts = [
        *map(json.dumps, lines + lines[-1:]),
        '[{"x": 1}]',
        '{"x": 1} {',
        '{"x": NaN}',
    ]
    assert collect_sorted_rows(
        infer_field_types(line_shapes(create_bodies_df(spark, *texts)))
    ) == [
        ("Int", "string", 1),
        ("a.b.c", "bigint", 2),
        ("both", "string", 1),
        ("clash", "string", 1),
        ("flag", "boolean", 1),
        ("huge", "double", 1),
        ("int", "bigint", 2),
        ("mixed", "double", 2),
    ]


def test_dotted_field_name_merges_with_nested_path_and_empty_name_is_kept(spark):
    shapes_df = line_shapes(
        create_bodies_df(spark, json.dumps({"a.b": 1, "a": {"b": 1.5}, "": True}))
    )
    assert collect_sorted_rows(infer_field_types(shapes_df)) == [
        ("", "boolean", 1),
        ("a.b", "double", 1),
    ]


def test_inferred_schema_covers_all_documents(spark):
    texts = [
        body({"order_id": 7, "n": 1}),
        body({"order_id": 8}, {"n": 1.5, "late": "x"}),
        "{} {",
    ]
    documents_df = read_inferred(create_bodies_df(spark, *texts))
    assert [dtype for _, dtype in documents_df.dtypes] == ["string", "double", "bigint"]
    headers_df = select_fields_as_strings(
        documents_df, ORDER_SCHEMA, ["order_id", "order_status"]
    )
    assert collect_sorted_rows(headers_df) == [("7", None), ("8", None), (None, None)]


def test_string_fields_preserve_numeric_literals_and_decode_escapes(spark):
    text = body(
        {
            "order_id": "#1",
            "customer_id": "#2",
            "order_status": "#3",
            "updated_at": '}",{',
        }
    )
    long_decimal = "-0." + "1234567890" * 3
    text = (
        text.replace('"#1"', "1.10")
        .replace('"#2"', "1e3")
        .replace("#3", r"Infinit\u0079")
    )
    texts = [text, f"[{text} ,\n{text.replace('1e3', long_decimal)}]"]
    accepted_df = get_accepted_documents(
        parse_bodies(create_bodies_df(spark, *texts), ORDER_SCHEMA)
    )
    assert collect_sorted_rows(
        accepted_df.select("customer_id", "order_id", "order_status", "updated_at")
    ) == [
        (customer_id, "1.10", "Infinity", '}",{')
        for customer_id in (long_decimal, "1e3", "1e3")
    ]


def test_handles_deep_nesting_and_very_large_numbers(spark):
    extras = {
        "deep": '{"a":' * 1_100 + "1" + "}" * 1_100,
        "huge": "9" * 5_000,
        "small": "1",
    }
    texts = [
        body({"order_id": "A", name: "#"}).replace('"#"', raw)
        for name, raw in extras.items()
    ]
    bodies_df = create_bodies_df(spark, *texts, f"[{','.join(texts)}]")
    assert get_accepted_documents(parse_bodies(bodies_df, ORDER_SCHEMA)).count() == 6
    assert collect_sorted_rows(infer_field_types(line_shapes(bodies_df))) == [
        ("deep" + ".a" * 1_100, "bigint", 1),
        ("huge", "double", 1),
        ("small", "bigint", 1),
        ("txt_detl_idt_pedi_pgto", "string", 3),
    ]
