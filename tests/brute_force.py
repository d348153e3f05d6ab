"""Brute-force reference implementations of the library's operations, and lossless image encoders."""

import hashlib
import json
import math
import struct
import zlib
from fractions import Fraction

import numpy as np


def make_png_chunk(chunk_type, body):
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def make_png_file(width, scanlines, bit_depth, colour_type, extra_chunks=b""):
    header = struct.pack(
        ">IIBBBBB", width, len(scanlines), bit_depth, colour_type, 0, 0, 0
    )
    data = make_png_chunk(
        b"IDAT", zlib.compress(b"".join(b"\0" + row for row in scanlines))
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + make_png_chunk(b"IHDR", header)
        + extra_chunks
        + data
        + make_png_chunk(b"IEND", b"")
    )


def png(pixels):
    """Encode greyscale, BGR or BGRA pixels as a PNG."""
    channel_order, colour_type = {1: ([0], 0), 3: ([2, 1, 0], 2), 4: ([2, 1, 0, 3], 6)}[
        pixels.shape[2]
    ]
    return make_png_file(
        pixels.shape[1],
        [row[:, channel_order].tobytes() for row in pixels],
        8,
        colour_type,
    )


def bmp(pixels, top_down=False):
    height, width, _ = pixels.shape
    data = b"".join(
        row.tobytes() + bytes(-width * 3 % 4)
        for row in (pixels if top_down else pixels[::-1])
    )
    header = struct.pack(
        "<IiiHHIIiiII",
        40,
        width,
        -height if top_down else height,
        1,
        24,
        0,
        len(data),
        0,
        0,
        0,
        0,
    )
    return b"BM" + struct.pack("<III", 54 + len(data), 0, 54) + header + data


def with_orientation(jpeg, orientation, byte_order=">"):
    """Return the JPEG with an added EXIF segment that specifies the given orientation."""
    directory = struct.pack(
        f"{byte_order}HIHHHIHHI", 42, 8, 1, 0x112, 3, 1, orientation, 0, 0
    )
    tiff = {">": b"MM", "<": b"II"}[byte_order] + directory
    return (
        jpeg[:2]
        + struct.pack(">HH", 0xFFE1, len(tiff) + 8)
        + b"Exif\0\0"
        + tiff
        + jpeg[2:]
    )


def upright(pixels, orientation):
    """Apply an EXIF orientation: flip horizontally if required, then rotate anticlockwise."""
    quarter_turns = {1: 0, 2: 0, 3: 2, 4: 2, 5: 1, 6: 3, 7: 3, 8: 1}[orientation]
    return np.rot90(
        pixels[:, ::-1] if orientation in (2, 4, 5, 7) else pixels, quarter_turns
    )


def noise(height, width, channels=3, seed=0):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def as_struct(pixels):
    return dict(
        zip(("height", "width", "channels", "data"), (*pixels.shape, pixels.tobytes()))
    )


def to_pixel_array(image):
    """Convert an image struct to a NumPy array, or return None if the struct is invalid."""
    if image is None or any(
        image[name] is None for name in ("height", "width", "channels", "data")
    ):
        return None
    shape = image["height"], image["width"], image["channels"]
    if (
        min(shape) < 1
        or shape[2] not in (1, 3, 4)
        or len(image["data"]) != math.prod(shape)
    ):
        return None
    return np.frombuffer(image["data"], np.uint8).reshape(shape)


def three_channels(pixels):
    return pixels.repeat(3, axis=2) if pixels.shape[2] == 1 else pixels[:, :, :3]


def resize(pixels, height, width):
    """Resize by area averaging, measuring pixel overlap on a grid of old_size * new_size subpixels per axis."""

    def overlap_weights(old_size, new_size):
        counts = np.zeros((new_size, old_size))
        np.add.at(
            counts,
            (
                np.arange(old_size * new_size) // old_size,
                np.arange(old_size * new_size) // new_size,
            ),
            1,
        )
        return counts

    old_height, old_width, _ = pixels.shape
    sums = (
        overlap_weights(old_height, height)
        @ pixels.transpose(2, 0, 1).astype(float)
        @ overlap_weights(old_width, width).T
    )
    area = old_height * old_width
    return (
        ((2 * sums.astype(np.int64) + area) // (2 * area))
        .astype(np.uint8)
        .transpose(1, 2, 0)
    )


def md5(content):
    return hashlib.md5(content).hexdigest()


def expected_splits(
    label, names, test_size=Fraction(1, 5), val_size=Fraction(1, 5), seed=7
):
    """Map each name under one label to its expected train, validation or test split."""
    shuffled_names = sorted(
        names, key=lambda name: md5(f"{seed}:{label}/{name}".encode())
    )
    splits = ["Test"] * math.ceil(len(shuffled_names) * test_size) + [
        "Validation"
    ] * math.ceil(len(shuffled_names) * val_size)
    return dict(zip(shuffled_names, splits + ["Train"] * len(shuffled_names)))


def parse_strict_json(text):
    """Parse JSON, rejecting NaN and Infinity. On invalid input, return the exception instead of raising it."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (ValueError, TypeError) as error:
        return error


def flatten_with_depth(value, depth=0):
    if isinstance(value, list):
        return [leaf for item in value for leaf in flatten_with_depth(item, depth + 1)]
    return [(depth, value)]


def infer_shape(value):
    """Return the shape of a nested numeric array, or None if it is ragged, empty or non-numeric."""
    if not isinstance(value, list):
        return () if type(value) in (int, float) else None
    item_shapes = {infer_shape(item) for item in value}
    return (
        None
        if len(item_shapes) != 1 or None in item_shapes
        else (len(value), *item_shapes.pop())
    )


def extract_payload_data(payload):
    request = parse_strict_json(payload)
    return request.get("data") if isinstance(request, dict) else None


def expected_request_error(payload, framework, height, width, channels):
    data = extract_payload_data(payload)
    leaves = [
        (depth, value) for depth, value in flatten_with_depth(data) if value is not None
    ]
    ranks = [4] if framework == "keras" else [3, 2] if channels == 1 else [3]
    leaves_valid = any(
        all(depth == rank and type(value) in (int, float) for depth, value in leaves)
        for rank in ranks
    )
    if not isinstance(data, list) or not leaves_valid:
        return "bad_payload"
    return (
        None
        if (infer_shape(data) or ())[-3:]
        in [(height, width, channels), (height, width)]
        else "bad_shape"
    )


def reply(body):
    """Parse a response body into a (classes, error) tuple."""
    value = parse_strict_json(body)
    if isinstance(value, str):
        return None, value
    classes = value if isinstance(value, list) else [value]
    if classes and all(
        type(item) is int and -(2**31) <= item < 2**31 for item in classes
    ):
        return classes, None
    return None, "bad_body"
