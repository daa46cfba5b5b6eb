"""Strict validation and splitting of JSON text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from snapfold.functions import as_column

# Parser options for standard JSON of any size. By default, Spark accepts single quotes and NaN.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def starts_with_array(body: Column | str) -> Column:
    """Check whether the first non-whitespace character opens a JSON array."""
    return as_column(body).rlike(r"\A[ \t\r\n]*\[")


def is_well_formed(body: Column | str) -> Column:
    """Check whether the entire body is a single JSON object or a single array of objects.

    ``from_json`` stops after the first value and ignores trailing content, such as the rest of a
    partially written line. To detect this, append a sentinel and check that the parser reaches it.
    The schema selects no payload fields, so the parser scans the text without building values.
    """
    body = as_column(body)
    is_array = starts_with_array(body)
    sentinel = xxhash64(body).cast("string")
    array_json = when(is_array, body).otherwise(concat(lit("["), body, lit("]")))
    with_sentinel = concat(
        lit("["), array_json, lit(',[{"_seal":"'), sentinel, lit('"}]]')
    )

    def is_valid(parts: Column) -> Column:
        objects = get(parts, 0)
        return (
            (get(get(parts, 1), 0)["_seal"] == sentinel)
            & forall(objects, lambda element: element.isNotNull())
            & (is_array | (array_size(objects) == 1))
        )

    # Bind the parsed result to a lambda argument so that it is evaluated only once.
    parsed = from_json(with_sentinel, "array<array<struct<_seal:string>>>", STRICT_JSON)
    return coalesce(exists(array(parsed), is_valid), lit(False))


def split_json_documents(body: Column | str) -> Column:
    """Return the JSON text of each top-level object in order, or null if the body is malformed."""
    body = as_column(body)
    documents = when(starts_with_array(body), _split_json_array(body)).otherwise(
        array(body)
    )
    return when(is_well_formed(body), documents)


def _split_json_array(array_json: Column) -> Column:
    """Split after each unquoted brace, then regroup the chunks into objects by nesting depth."""

    def track_depth(acc: Column, chunk: Column) -> Column:
        depth = acc["depth"] + when(chunk.endswith("{"), 1).otherwise(-1)
        count, ends = acc["count"] + 1, acc["ends"]
        ends = when(depth == 0, concat(ends, array(count))).otherwise(ends)
        return struct(depth.alias("depth"), count.alias("count"), ends.alias("ends"))

    def group_chunks(chunks: Column) -> Column:
        def join_chunks(start: Column, end: Column) -> Column:
            joined = array_join(F.slice(chunks, start + 1, end - start), "")
            return ltrim(joined, lit("[, \t\r\n"))

        def extract_documents(final_state: Column) -> Column:
            ends = final_state["ends"]
            return array_compact(
                zip_with(ends, F.slice(ends, 2, size(ends)), join_chunks)
            )

        zero = lit(0)
        initial_state = struct(
            zero.alias("depth"), zero.alias("count"), array(zero).alias("ends")
        )
        return aggregate(chunks, initial_state, track_depth, extract_documents)

    json_chunks = regexp_extract_all(
        array_json, lit(rf'(?:[^{{}}"]++|{JSON_STRING})*+[{{}}]'), 0
    )
    return flatten(transform(array(json_chunks), group_chunks))


def quote_numbers(text: Column, field_names: Iterable[str]) -> Column:
    """Quote the numeric values of the given JSON fields. Malformed JSON stays malformed.

    This preserves the original digits when a field is read as a string. Otherwise, Spark would
    reformat 1.10 as 1.1.
    """
    field_pattern = "|".join(map(re.escape, sorted(field_names))) or "(?!)"
    # Few colons precede a number, so check for one before running the field name lookbehind.
    colon_pattern = rf':(?=\s*+[-\d])(?<="(?:{field_pattern})"\s{{0,8}}:)'
    number_pattern = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
    return regexp_replace(text, rf"{colon_pattern}(\s*+)({number_pattern})", ':$1"$2"')
