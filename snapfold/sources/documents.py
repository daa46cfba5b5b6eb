"""Parse JSON bodies into typed documents and assign a rejection reason to invalid ones."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from snapfold.functions.json_text import (
    STRICT_JSON,
    split_json_documents,
    starts_with_array,
    quote_numbers,
)

MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"
NO_KEY = "no_key"

_JSON_NAME = "json_name"
_CORRUPT_RECORD_COLUMN = "_unreadable"


def json_field(
    name: str, json_name: str, data_type: DataType = StringType()
) -> StructField:
    """Create a field named ``json_name`` in JSON documents and ``name`` in tables."""
    return StructField(name, data_type, metadata={_JSON_NAME: json_name})


def json_name(field: StructField) -> str:
    """Return the field's JSON name, defaulting to its column name."""
    return field.metadata.get(_JSON_NAME, field.name)


def get_json_names(fields: StructType) -> dict[str, str]:
    """Map each top-level column name to its JSON name."""
    return {field.name: json_name(field) for field in fields}


def _rename_fields(
    data_type: DataType, get_name: Callable[[StructField], str]
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_rename_fields(data_type.elementType, get_name))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(get_name(field), _rename_fields(field.dataType, get_name))
                for field in data_type
            ]
        )
    return data_type


def _walk_fields(data_type: DataType) -> Iterator[StructField]:
    if isinstance(data_type, ArrayType):
        yield from _walk_fields(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield field
            yield from _walk_fields(field.dataType)


def _get_string_field_names(fields: StructType) -> set[str]:
    """Return the JSON field names that are declared as strings everywhere they appear."""
    all_fields = list(_walk_fields(fields))
    non_string_fields = [
        field for field in all_fields if not isinstance(field.dataType, StringType)
    ]
    return set(map(json_name, all_fields)) - set(map(json_name, non_string_fields))


@dataclass(frozen=True)
class DocumentSchema:
    """Schema and validation rules for a feed's documents.

    Attributes:
        fields: The declared fields; use ``json_field`` where the JSON name differs.
        key: Optional key field. Documents in which it is missing or null are rejected.
        non_finite_numbers: Whether "NaN" and "Infinity" count as numbers, as Spark writes them.
        enforced: If set, only type mismatches in these fields reject a document. Mismatched values
            in other fields are read as null.
        date_name: The upstream name for the processing date, if any.
    """

    fields: StructType
    key: str | None = None
    non_finite_numbers: bool = False
    enforced: StructType | None = None
    date_name: str | None = None

    @property
    def in_json(self) -> StructType:
        """The schema with JSON field names."""
        return _rename_fields(self.fields, json_name)

    @property
    def in_tables(self) -> StructType:
        """The schema with table column names."""
        return _rename_fields(self.fields, lambda field: field.name)

    def widened_to(self, fields: StructType) -> "DocumentSchema":
        """Return a schema that reads ``fields`` but keeps this schema's validation rules."""
        return replace(self, fields=fields, enforced=self.enforced or self.fields)


def parse_bodies(
    records: DataFrame, schema: DocumentSchema, keep_text: bool = False
) -> DataFrame:
    """Parse the ``body`` column and add a ``documents`` array with one element per document.

    Each element holds ``doc_index``, the typed ``fields``, the rejection ``reason`` (null if
    accepted) and, if ``keep_text`` is set, the JSON ``text``. A body must be an object or an array
    of objects; anything else yields a single element with the reason 'malformed'. Missing fields
    are null and undeclared fields are ignored, at every nesting level.
    """
    # Filters are not pushed through a generator, so they cannot make Spark parse a body twice.
    return records.select(
        "*",
        explode(array(_build_parse_expression(schema, keep_text))).alias("documents"),
    )


@lru_cache(maxsize=32)
def _build_parse_expression(schema: DocumentSchema, keep_text: bool) -> Column:
    """Build the parse expression. Cached, as building it is slower than parsing a small batch."""
    options = {
        **STRICT_JSON,
        "allowNonNumericNumbers": str(schema.non_finite_numbers),
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }

    def parse_json(text: Column, fields: StructType) -> Column:
        read_schema = _rename_fields(fields, json_name).add(
            _CORRUPT_RECORD_COLUMN, StringType()
        )
        return from_json(
            quote_numbers(text, _get_string_field_names(fields)), read_schema, options
        )

    def parse_document(text: Column) -> Column:
        return struct(
            text.alias("text"), parse_json(text, schema.fields).alias("value")
        )

    def validate_document(document: Column, index: Column) -> Column:
        text, value = document["text"], document["value"]
        has_wrong_type = value[_CORRUPT_RECORD_COLUMN].isNotNull()
        if schema.enforced:
            has_wrong_type &= parse_json(text, schema.enforced)[
                _CORRUPT_RECORD_COLUMN
            ].isNotNull()
        reason = when(text.isNull(), MALFORMED).when(has_wrong_type, WRONG_TYPE)
        if schema.key:
            reason = reason.when(
                value[json_name(schema.fields[schema.key])].isNull(), NO_KEY
            )
        return struct(
            index.alias("doc_index"),
            reason.alias("reason"),
            value.dropFields(_CORRUPT_RECORD_COLUMN)
            .cast(schema.in_tables)
            .alias("fields"),
            *([text.alias("text")] if keep_text else []),
        )

    texts = coalesce(split_json_documents("body"), array(lit(None).cast("string")))
    documents = coalesce(
        _parse_valid_object(schema, options), transform(texts, parse_document)
    )
    return transform(documents, validate_document)


def _parse_valid_object(schema: DocumentSchema, options: dict[str, str]) -> Column:
    """Validate and parse a single object with no type mismatches in one pass, or return null.

    This is the fast path for the common case. As in ``is_well_formed``, the parser must reach a
    sentinel appended directly after the body.
    """
    body = col("body")
    sentinel = xxhash64("body").cast("string")
    wrapped = concat(
        lit('{"all":['),
        body,
        lit(f',{{"{_CORRUPT_RECORD_COLUMN}":"'),
        sentinel,
        lit('"}]}'),
    )
    array_type = ArrayType(schema.in_json.add(_CORRUPT_RECORD_COLUMN, StringType()))
    read_schema = (
        StructType().add("all", array_type).add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    parsed = from_json(
        quote_numbers(wrapped, _get_string_field_names(schema.fields)),
        read_schema,
        options,
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        value = get(wrapper["all"], 0)
        trailer = get(wrapper["all"], 1)
        is_valid = wrapper[_CORRUPT_RECORD_COLUMN].isNull() & (
            trailer[_CORRUPT_RECORD_COLUMN] == sentinel
        )
        is_valid &= value.isNotNull() & value[_CORRUPT_RECORD_COLUMN].isNull()
        return when(is_valid, array(struct(body.alias("text"), value.alias("value"))))

    return when(
        ~starts_with_array(body), get(transform(array(parsed), unwrap_if_valid), 0)
    )


def explode_documents(parsed_df: DataFrame) -> DataFrame:
    """Explode ``parse_bodies`` output to one row per document, keeping the record's columns."""
    return parsed_df.select("*", inline("documents")).drop("documents")


def get_accepted_documents(
    parsed_df: DataFrame, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Return one row per accepted document: the ``keep`` columns, then the declared fields."""
    return (
        explode_documents(parsed_df)
        .filter(col("reason").isNull())
        .select(*keep, "fields.*")
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return records with rejected documents, listing each index and reason in ``rejects``."""
    rejects = transform(
        F.filter("documents", lambda document: document["reason"].isNotNull()),
        lambda document: struct(document["doc_index"], document["reason"]),
    ).cast("array<struct<doc_index:int,reason:string>>")
    return (
        parsed_df.withColumn("rejects", rejects)
        .drop("documents")
        .filter(size("rejects") > 0)
    )


def drop_valid_bodies(parsed_df: DataFrame) -> DataFrame:
    """Set ``body`` to null for records with no rejected documents, which halves the cache size."""
    has_rejects = exists("documents", lambda document: document["reason"].isNotNull())
    return parsed_df.withColumn("body", when(has_rejects, col("body")))
