"""Recover documents that were rejected only because of number formatting."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    isnull,
    regexp_extract,
    translate,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from snapfold.functions.leaves import map_leaves
from snapfold.sources.documents import DocumentSchema, explode_documents, parse_bodies


def _parse_integer(text: Column) -> Column:
    return regexp_extract(text, r"\A(-?\d+)([.,]00?)?\z", 1).try_cast("bigint")


def _parse_double(text: Column) -> Column:
    is_valid_format = text.rlike(r"\A-?\d+(,\d\d?|(\.\d+)?([eE][+-]?\d+)?)\z")
    return when(is_valid_format, translate(text, ",", ".").try_cast("double"))


_NUMBER_PARSERS = {LongType: _parse_integer, DoubleType: _parse_double}


def repair_numbers(
    rejected_df: DataFrame, schema: DocumentSchema, keep: Sequence[str]
) -> DataFrame:
    """Recover rejected documents from ``get_rejected_records`` by parsing numbers from strings.

    An integer may be quoted or have one or two decimal zeros. A double may be quoted, with either
    a decimal point or a decimal comma followed by one or two digits. Nothing else is coerced:
    "1,299" is ambiguous, and fractional quantities are invalid. The result has the ``keep``
    columns, then the declared fields.
    """
    string_schema = replace(
        schema, fields=_numeric_types_to_string(schema.fields), enforced=None
    )
    was_rejected = array_contains("rejects.doc_index", col("doc_index"))
    reparsed_df = explode_documents(parse_bodies(rejected_df, string_schema))
    candidates = reparsed_df.filter(was_rejected & col("reason").isNull())
    candidates = candidates.withColumn(
        "read", map_leaves(col("fields"), schema.fields, _NUMBER_PARSERS)
    )

    def get_null_mask(column: str) -> Column:
        return map_leaves(
            col(column), schema.fields, dict.fromkeys(_NUMBER_PARSERS, isnull)
        )

    return candidates.filter(get_null_mask("read") == get_null_mask("fields")).select(
        *keep, "read.*"
    )


def _numeric_types_to_string(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_numeric_types_to_string(data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [
            StructField(
                field.name,
                _numeric_types_to_string(field.dataType),
                metadata=field.metadata,
            )
            for field in data_type
        ]
        return StructType(fields)
    return StringType() if type(data_type) in _NUMBER_PARSERS else data_type
