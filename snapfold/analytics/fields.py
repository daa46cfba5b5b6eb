"""Schema drift detection and field type inference for raw JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    bit_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    flatten,
    from_json,
    get,
    inline_outer,
    lit,
    map_keys,
    regexp_extract_all,
    rtrim,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from snapfold.functions.json_text import (
    JSON_STRING,
    STRICT_JSON,
    is_well_formed,
    starts_with_array,
)
from snapfold.operators.joins import null_safe_join
from snapfold.sources.documents import DocumentSchema, explode_documents, parse_bodies
from snapfold.workspace import materialize

# JSON value kinds are bit flags, so all kinds seen at a path fit in one bitmask.
_INTEGER = 1
_FRACTION = 2
_BOOLEAN = 4
_STRING = 8
_OBJECT = 16
# Matches a key with its colon, a scalar value, a brace or a bracket.
_TOKEN = rf"{JSON_STRING}(?:\s*+:)?|[{{}}\[\]]|[-+.\w]++"
_PARSER_STATE_SCHEMA = "struct<open: array<string>, path: string, seen: array<struct<path: string, kind: int>>>"


def undeclared_fields(files: DataFrame, schema: DocumentSchema) -> DataFrame:
    """Report fields in accepted documents that are dropped because ``schema`` omits them.

    Returns each field's dot-separated path from the root, document count, and first and last
    arrival times. Fields nested under an undeclared field are not listed.
    """
    documents = explode_documents(parse_bodies(files, schema, keep_text=True))
    paths = array_distinct(_undeclared_paths(col("text"), schema.in_json, ""))
    return (
        documents.filter(col("reason").isNull())
        .select("arrived_at", explode(paths).alias("field_path"))
        .groupBy("field_path")
        .agg(
            count("*").alias("document_count"),
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
        )
    )


def _unwrap_array_type(data_type: DataType) -> DataType:
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type


def _undeclared_paths(text: Column, schema: StructType, prefix: str) -> Column:
    """Return the undeclared paths in the JSON text of an object or an array of objects."""
    field_types = {field.name: _unwrap_array_type(field.dataType) for field in schema}

    def find_in_object(json_object: Column) -> Column:
        extra_keys = array_except(map_keys(json_object), lit(schema.names))
        direct_paths = transform(extra_keys, lambda name: concat(lit(prefix), name))
        nested_paths = [
            _undeclared_paths(json_object[name], field_type, f"{prefix}{name}.")
            for name, field_type in field_types.items()
            if isinstance(field_type, StructType)
        ]
        return flatten(array_compact(array(direct_paths, *nested_paths)))

    as_array = when(starts_with_array(text), text).otherwise(
        concat(lit("["), text, lit("]"))
    )
    objects = from_json(as_array, "array<map<string,string>>", STRICT_JSON)
    return flatten(array_compact(transform(objects, find_in_object)))


def infer_field_types(shapes: DataFrame) -> DataFrame:
    """Return the inferred type and line count of each scalar path in the ``line_shapes`` output.

    Arrays do not add a path segment. The type is the narrowest of bigint, double, boolean and
    string that fits all values. A path with both scalars and objects is typed as string, and its
    nested paths are omitted.
    """
    kinds = col("kinds")
    paths = (
        _count_value_kinds(shapes)
        .groupBy("field_path")
        .agg(
            bit_or(kinds).alias("kinds"),
            F.sum(when(kinds != _OBJECT, col("lines"))).alias("line_count"),
        )
        .filter(kinds != _OBJECT)
    )
    paths = materialize(paths, "paths")
    segments = split("field_path", r"\.")
    ancestors = explode(
        transform(segments, lambda _, depth: F.slice(segments, 1, depth))
    ).alias("names")
    scalar_paths = paths.select(segments.alias("names"))
    shadowed_paths = null_safe_join(
        paths.select("field_path", ancestors), scalar_paths, ["names"], "semi"
    )
    value_type = (
        when(kinds == _INTEGER, "bigint")
        .when(kinds.isin(_FRACTION, _INTEGER | _FRACTION), "double")
        .when(kinds == _BOOLEAN, "boolean")
        .otherwise("string")
    )
    leaf_paths = null_safe_join(paths, shadowed_paths, ["field_path"], "anti")
    return leaf_paths.select("field_path", value_type.alias("value_type"), "line_count")


def line_shapes(lines: DataFrame) -> DataFrame:
    """Group single-object JSON bodies by ``shape``, with a ``lines`` count and a sample ``body``.

    A shape is a body's token sequence with values replaced by their kinds, except for nulls and
    integers that overflow 64 bits. Most lines share a shape with many others, so this small result
    is enough to profile all their fields.
    """

    def normalize_token(token: Column) -> Column:
        kind = (
            when(token.endswith(":") | token.isin(*"{}[]", "null"), None)
            .when(token.startswith('"'), _STRING)
            .when(token.isin("true", "false"), _BOOLEAN)
            .when(token.rlike("[.eE]"), _FRACTION)
            .when(token.try_cast("bigint").isNotNull(), _INTEGER)
        )
        return coalesce(kind.cast("string"), token)

    objects = lines.filter(~starts_with_array("body") & is_well_formed("body"))
    shape = transform(
        regexp_extract_all("body", lit(_TOKEN), 0), normalize_token
    ).alias("shape")
    shapes = objects.groupBy(shape).agg(
        count("*").alias("lines"), first("body").alias("body")
    )
    return materialize(shapes, "shapes")


def _count_value_kinds(shapes: DataFrame) -> DataFrame:
    """Return the ``lines`` count and ``kinds`` bitmask for each shape and field path.

    The parser keeps the paths of open objects on a stack, so it supports any nesting depth.
    """

    def consume_token(state: Column, token: Column) -> Column:
        stack = state["open"]
        path = state["path"]
        seen = state["seen"]
        parent_path = try_element_at(stack, lit(-1))
        key_json = concat(lit("["), rtrim(token, lit(":")), lit("]"))
        key = get(from_json(key_json, "array<string>", STRICT_JSON), 0)
        kind = coalesce(token.try_cast("int"), lit(_FRACTION))

        def record_kind(value_kind: Column) -> Column:
            entry = struct(path.alias("path"), value_kind.alias("kind"))
            is_new = ~array_contains(seen, entry)
            return when(is_new, array_append(seen, entry)).otherwise(seen)

        def make_state(*fields: Column) -> Column:
            return struct(*fields).cast(_PARSER_STATE_SCHEMA)

        return (
            when(
                token.endswith(":"),
                make_state(stack, concat(parent_path, lit("."), key), seen),
            )
            .when(
                token == "{",
                make_state(array_append(stack, path), path, record_kind(lit(_OBJECT))),
            )
            .when(
                token == "}",
                make_state(F.slice(stack, 1, size(stack) - 1), parent_path, seen),
            )
            .when(token.isin("null", "[", "]"), state)
            .otherwise(make_state(stack, path, record_kind(kind)))
        )

    initial_state = struct(array(), lit(""), array()).cast(_PARSER_STATE_SCHEMA)
    seen = aggregate("shape", initial_state, consume_token, lambda state: state["seen"])
    hashed_shapes = shapes.withColumn("number", sha2(array_join("shape", " "), 256))
    return (
        hashed_shapes.select("number", "lines", inline_outer(seen))
        .filter(col("path") != "")
        .groupBy("number", "lines", substr("path", lit(2)).alias("field_path"))
        .agg(bit_or("kind").alias("kinds"))
    )
