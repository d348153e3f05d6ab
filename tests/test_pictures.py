"""Tests for image decoding, encoding and resizing. All corrupt files are synthetic."""

import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit

from pixelyard.functions.pictures import JAR_CONFIG_KEY, ImageFunctions, build_jar
from pixelyard.operators.images import (
    decode_images,
    flag_bad_images,
    measure_images,
    resize_images,
)
from pixelyard.schemas import IMAGE_STRUCT
from pixelyard.session import create_local_dataframe
from tests import brute_force
from tests.brute_force import (
    to_pixel_array,
    as_struct,
    bmp,
    noise,
    png,
    make_png_chunk,
    make_png_file,
    three_channels,
)
from tests.support import assert_rows, at, create_table_df


def decode(spark, contents):
    files_df = create_local_dataframe(
        spark, [(content,) for content in contents], "content binary"
    )
    return [to_pixel_array(row.image) for row in decode_images(files_df).collect()]


def encode(spark, images, file_format):
    df = create_local_dataframe(
        spark, [(as_struct(pixels),) for pixels in images], f"image {IMAGE_STRUCT}"
    )
    return [
        row[0]
        for row in df.select(
            ImageFunctions(spark).encode(col("image"), lit(file_format))
        ).collect()
    ]


def resize(spark, cases):
    df = create_local_dataframe(
        spark,
        [(as_struct(pixels), *size) for pixels, *size in cases],
        f"image {IMAGE_STRUCT}, h int, w int",
    )
    resized_df = df.select(ImageFunctions(spark).resize(df.image, df.h, df.w))
    return [to_pixel_array(image) for (image,) in resized_df.collect()]


def test_lossless_files_decode_exactly(spark):
    images = [
        noise(3, width, channels) for width in (1, 2, 5, 8) for channels in (1, 3, 4)
    ]
    bgr_images = [three_channels(pixels) for pixels in images]
    files = [
        *map(png, images),
        *map(bmp, bgr_images),
        *(bmp(pixels, top_down=True) for pixels in bgr_images),
    ]
    for decoded, expected in zip(decode(spark, files), bgr_images * 3, strict=True):
        np.testing.assert_array_equal(decoded, expected)


def test_decodes_uncommon_png_colour_types_and_bit_depths(spark):
    expected_by_content = {
        make_png_file(
            2, [bytes([1, 0])], 8, 3, make_png_chunk(b"PLTE", bytes([1, 2, 3, 4, 5, 6]))
        ): [6, 5, 4, 3, 2, 1],
        make_png_file(2, [bytes([0b1000_0000])], 1, 0): [255] * 3 + [0] * 3,
        make_png_file(1, [bytes([100, 0])], 8, 4): [100] * 3,
        make_png_file(1, [bytes([100, 100])], 16, 0): [100] * 3,
        make_png_file(1, [bytes([10, 10, 20, 20, 30, 30])], 16, 2): [30, 20, 10],
    }
    assert [
        pixels.ravel().tolist() for pixels in decode(spark, expected_by_content)
    ] == list(expected_by_content.values())


@pytest.mark.parametrize("file_format", ["jpeg", "png", "bmp"])
def test_file_truncated_at_any_offset_is_undecodable(spark, file_format):
    [content] = encode(spark, [noise(9, 9)], file_format)
    *truncated, complete, padded = decode(
        spark,
        [*(content[:length] for length in range(len(content) + 1)), content + b"junk"],
    )
    assert [
        length for length, pixels in enumerate(truncated) if pixels is not None
    ] == []
    np.testing.assert_array_equal(complete, padded)
    assert complete.shape == (9, 9, 3)


def test_png_with_oversized_header_dimensions_is_undecodable(spark):
    sizes = [(8, 2**30), (250, 2**20), (120, 2**20)]
    assert (
        decode(
            spark,
            [make_png_file(width, [b"x"] * height, 16, 6) for height, width in sizes],
        )
        == [None] * 3
    )


@pytest.mark.parametrize("file_format", ["jpeg", "bmp"])
def test_jpeg_and_bmp_with_oversized_header_dimensions_are_undecodable(
    spark, file_format
):
    [content] = encode(spark, [noise(9, 9)], file_format)
    if file_format == "jpeg":
        corrupt_files = [
            content.replace(
                struct.pack(">HH", 9, 9), struct.pack(">HH", 65_000, 65_000), 1
            )
        ]
    else:
        corrupt_files = [
            content[:18] + struct.pack("<ii", *size) + content[26:]
            for size in [(50_000, 50_000), (600_000_000, 1)]
        ]
    assert decode(spark, corrupt_files) == [None] * len(corrupt_files)


def test_image_over_value_size_limit_is_measured_but_raises_on_decode(spark):
    files_df = create_local_dataframe(
        spark,
        [(make_png_file(28_000, [bytes(3500)] * 28_000, 1, 0),)],
        "content binary",
    )
    assert_rows(
        measure_images(files_df).select("image.height", "error"), [(28_000, None)]
    )
    with pytest.raises(Exception, match="do not fit in one value"):
        decode_images(files_df).collect()


@pytest.mark.parametrize("write", [png, bmp])
def test_image_spanning_multiple_row_bands_decodes_exactly(spark, write, tmp_path):
    pixels = np.tile(noise(4200, 1), (1, 4100, 1))
    (tmp_path / "large").write_bytes(write(pixels))
    decoded_df = decode_images(
        spark.read.format("binaryFile").load(str(tmp_path)), (4200, 1)
    )
    np.testing.assert_array_equal(
        to_pixel_array(decoded_df.select("image").first().image), pixels[:, :1]
    )


def test_applies_exif_orientation_only_when_requested(spark):
    [jpeg] = encode(spark, [noise(4, 6)], "jpeg")
    [pixels] = decode(spark, [jpeg])
    tagged_rows = [
        (brute_force.with_orientation(jpeg, tag, "<>"[tag % 2]),)
        for tag in range(1, 10)
    ]
    files_df = create_local_dataframe(spark, tagged_rows, "content binary")
    expected = [brute_force.upright(pixels, tag) for tag in (*range(1, 9), 1)]
    for size in (None, (3, 2)):
        for row, oriented in zip(
            decode_images(files_df, size, upright=True).collect(), expected, strict=True
        ):
            np.testing.assert_array_equal(
                to_pixel_array(row.image),
                brute_force.resize(oriented, *size) if size else oriented,
            )
    assert all(
        np.array_equal(to_pixel_array(row.image), pixels)
        for row in decode_images(files_df).collect()
    )


def test_decodes_highly_compressed_large_image(spark):
    assert decode(spark, [make_png_file(2000, [bytes(250)] * 2000, 1, 0)])[0].shape == (
        2000,
        2000,
        3,
    )


def test_encode_decode_round_trip(spark):
    images = [noise(6, 8), noise(1, 3), noise(5, 2, 1), noise(17, 4, 4)]
    for file_format, tolerance in [("png", 0), ("bmp", 0), ("jpeg", 5)]:
        for decoded, pixels in zip(
            decode(spark, encode(spark, images, file_format)), images, strict=True
        ):
            assert (
                np.abs(decoded.astype(int) - three_channels(pixels)).mean() <= tolerance
            )


def test_flags_bad_files_with_reason(spark):
    contents = {
        "good": png(noise(2, 2)),
        "empty": b"",
        "page": b"<html>",
        "cut": png(noise(2, 2))[:40],
    }
    files_df = create_table_df(
        spark,
        "image_files",
        [(path, at(), content) for path, content in contents.items()],
    )
    assert_rows(
        flag_bad_images(files_df),
        [("empty", 0, "empty"), ("page", 6, "not_an_image"), ("cut", 40, "damaged")],
    )


def test_resize_matches_hand_computed_values(spark):
    gradients = [
        np.arange(0, 160, 10, np.uint8).reshape(4, 4, 1),
        np.arange(0, 241, 30, np.uint8).reshape(3, 3, 1),
    ]
    pixel_pair = np.array([[[0], [1]]], np.uint8)
    resized = resize(
        spark,
        [
            (gradients[0], 2, 2),
            (gradients[1], 2, 2),
            (pixel_pair, 1, 1),
            (pixel_pair * 90, 1, 3),
        ],
    )
    assert [pixels.ravel().tolist() for pixels in resized] == [
        [25, 45, 105, 125],
        [40, 80, 160, 200],
        [1],
        [0, 45, 90],
    ]


SIDE_LENGTHS = st.integers(1, 23)
PICTURES = arrays(
    np.uint8, st.tuples(SIDE_LENGTHS, SIDE_LENGTHS, st.sampled_from([1, 3, 4]))
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(PICTURES, SIDE_LENGTHS, SIDE_LENGTHS), min_size=10, max_size=20)
)
def test_resize_matches_exact_area_average(spark, cases):
    for resized, case in zip(resize(spark, cases), cases, strict=True):
        np.testing.assert_array_equal(resized, brute_force.resize(*case))


def test_resize_preserves_values_of_large_white_image(spark):
    [resized] = resize(spark, [(np.full((3000, 3000, 1), 255, np.uint8), 7, 3)])
    assert resized.shape == (7, 3, 1) and (resized == 255).all()


def test_resize_rejects_zero_target_dimension(spark):
    with pytest.raises(ValueError, match="positive size"):
        resize_images(create_table_df(spark, "image_arrays", []), [(0, 5)])


def test_uses_configured_prebuilt_jar(spark, tmp_path):
    (tmp_path / "prebuilt.jar").write_bytes(build_jar(spark))
    session = spark.newSession()
    session.conf.set(JAR_CONFIG_KEY, str(tmp_path / "prebuilt.jar"))
    assert decode(session, [png(noise(2, 3))])[0].shape == (2, 3, 3)
    assert any(
        jar.endswith("prebuilt.jar") for (jar,) in session.sql("LIST JARS").collect()
    )
