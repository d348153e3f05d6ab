"""Encode and decode scoring responses: JSON containing a class ID, a list of class IDs or an error message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    struct,
    substring,
    to_json,
    when,
)

from pixelyard.functions.arrays import bind

BAD_BODY = "bad_body"

# Patterns for JSON whitespace, integers and strings. Possessive quantifiers avoid a stack overflow on long bodies.
_SPACE = r"[ \t\n\r]*+"
_INTEGER = rf"{_SPACE}-?(?:0|[1-9][0-9]*+){_SPACE}"
_INTEGER_LIST = rf"{_SPACE}\[{_INTEGER}(?:,{_INTEGER})*+\]{_SPACE}"
_STRING = (
    rf'{_SPACE}"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"{_SPACE}'
)


def encode_response(class_ids: Column, error: Column, as_list: bool) -> Column:
    """Build a response body: the error as a JSON string if set, otherwise the class ID list or its single element."""
    error_json = to_json(array(error))
    result = class_ids if as_list else get(class_ids, 0)
    return when(error.isNull(), result.cast("string")).otherwise(
        substring(error_json, 2, length(error_json) - 2)
    )


def parse_response_classes(body: Column) -> Column:
    """Parse class IDs from a body that is a 32-bit integer or a non-empty list of them; otherwise return null."""
    array_json = when(_full_match(body, _INTEGER), _wrap_in_brackets(body)).when(
        _full_match(body, _INTEGER_LIST), body
    )
    return from_json(array_json, "array<int>")


def decode_response(body: Column) -> Column:
    """Parse a response body into a struct of ``class_ids`` and ``error``, exactly one of which is null.

    A JSON string is treated as an error even if it looks numeric, so an error is never mistaken for a class ID.
    """
    class_ids = parse_response_classes(body)
    message = when(
        _full_match(body, _STRING),
        from_json(_wrap_in_brackets(body), "array<string>")[0],
    ).otherwise(BAD_BODY)
    return bind(
        class_ids,
        lambda ids: struct(
            ids.alias("class_ids"), when(ids.isNull(), message).alias("error")
        ),
    )


def _full_match(body: Column, pattern: str) -> Column:
    return body.rlike(rf"\A{pattern}\z")


def _wrap_in_brackets(body: Column) -> Column:
    return concat(lit("["), body, lit("]"))
