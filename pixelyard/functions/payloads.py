"""Encode and decode scoring requests: JSON tensor payloads such as ``{"data": [[[0, 17, 255]]]}``.

A tensor is a struct of ``shape`` (dimensions, outermost first) and ``values`` (flattened in row-major
order). Payloads are parsed with built-in expressions, so the data stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    concat,
    flatten,
    forall,
    from_json,
    get,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from pixelyard.functions.arrays import bind
from pixelyard.functions.pictures import ImageFunctions

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_request(udfs: ImageFunctions, image: Column) -> Column:
    """Serialize one valid image as a JSON request in HWC (height, width, channel) order."""
    return concat(lit('{"data": '), udfs.to_json(image), lit("}"))


def encode_batch_request(udfs: ImageFunctions, images: Column) -> Column:
    """Serialize an array of valid images as a JSON request in NHWC (image, height, width, channel) order."""
    return concat(
        lit('{"data": ['), array_join(transform(images, udfs.to_json), ", "), lit("]}")
    )


def _parse_data_field(payload: Column, data_type: str) -> Column:
    """Parse ``data`` as ``data_type``; return null on a type mismatch or if the payload is not exactly one JSON object.

    Spark's parser ignores trailing content after the first JSON value. To detect it, wrap the payload in an array
    with a sentinel containing the payload's hash, and accept it only if the sentinel parses as the second element.
    """
    sentinel = xxhash64(payload)
    wrapped = concat(
        lit("["), payload, lit(', {"seal": '), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped, f"array<struct<data: {data_type}, seal: string>>", STRICT_JSON
    )
    return bind(
        parsed,
        lambda items: when(
            get(items, 1)["seal"] == sentinel.cast("string"), items[0]["data"]
        ),
    )


def read_tensor(payload: Column, rank: int) -> Column:
    """Parse the payload as a tensor; return null unless ``data`` is a rectangular numeric array of the given rank."""

    def flatten_tensor(level: Column, shape: list[Column]) -> Column:
        if len(shape) == rank:
            # JSON has no NaN, so array_contains returns null if any element is null, and false otherwise.
            is_complete = (size(level) > 0) & array_contains(
                level, float("nan")
            ).isNotNull()
            return when(
                is_complete, struct(array(*shape).alias("shape"), level.alias("values"))
            )
        length = size(get(level, 0))
        is_rectangular = forall(level, lambda item: size(item) == length)
        return when(
            is_rectangular,
            bind(flatten(level), lambda inner: flatten_tensor(inner, [*shape, length])),
        )

    data = _parse_data_field(payload, "array<" * rank + "double" + ">" * rank)
    return bind(data, lambda outer: flatten_tensor(outer, [size(outer)]))


def decode_request(payload: Column, ranks: Sequence[int] = (3, 4, 2)) -> Column:
    """Parse the payload as a tensor of any of the given ranks; return null if none matches."""

    def may_have_rank(rank: int) -> Column:
        return payload.rlike(rf":\s*+(?:\[\s*+){{{rank}}}[-0-9]")

    return coalesce(
        *(when(may_have_rank(rank), read_tensor(payload, rank)) for rank in ranks)
    )


def numeric_nesting_depth(payload: Column) -> Column:
    """Return the nesting depth of the numbers in ``data``, which may be ragged, or 0 if it has no numbers.

    Return null unless ``data`` is an array of only arrays, nulls and numbers, with all numbers at the same depth.
    """

    def bracket_balance(text: Column) -> Column:
        return octet_length(replace(text, lit("]"))) - octet_length(
            replace(text, lit("["))
        )

    def get_uniform_depth(separators: Column) -> Column:
        # All numbers have the same depth if each separator between them opens as many brackets as it closes.
        is_uniform = forall(
            F.slice(separators, 2, size(separators) - 2),
            lambda sep: bracket_balance(sep) == 0,
        )
        return when(size(separators) == 1, 0).when(
            is_uniform, bracket_balance(separators[0])
        )

    def parse_depth(text: Column) -> Column:
        is_numeric_array = text.startswith("[") & ~text.rlike('["{tf]')
        return when(
            is_numeric_array, bind(split(text, "[-+.0-9eE]+"), get_uniform_depth)
        )

    return bind(to_json(_parse_data_field(payload, "variant")), parse_depth)


def to_chw_tensor(values: Column, channels: Column, scale: float = 1.0) -> Column:
    """Reorder a flat array from HWC to CHW, multiply by ``scale`` and cast to float32."""
    reordered = channels_first(values, channels)
    return (
        reordered if scale == 1 else transform(reordered, lambda value: value * scale)
    ).cast("array<float>")


def channels_first(values: Column, channels: Column) -> Column:
    """Reorder a flat array from channels-last (HWC) to channels-first (CHW)."""

    def extract_channel(channel: Column) -> Column:
        return transform(
            sequence(channel, size(values) - 1, channels), lambda i: values[i]
        )

    return flatten(transform(sequence(lit(0), channels - 1), extract_channel))
