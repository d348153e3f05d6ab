"""Column functions for image files and decoded images.

An image is a struct of ``height``, ``width``, ``channels`` and ``data``: one unsigned byte per value, in
HWC (height, width, channel) order. Supported channel counts are 1 (greyscale), 3 (BGR) and 4 (BGRA).

Spark has no column-level image codec, so decoding, encoding and resizing use the Java UDFs in
``Pictures.java``, built on the JDK's ImageIO. They are compiled on first use. If the driver has
no JDK, prebuild the JAR with ``pixelyard build-jar`` and set ``spark.pixelyard.jar`` to its path.
"""

from __future__ import annotations

import os
import subprocess
import threading
import uuid
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_udf,
    coalesce,
    lit,
    octet_length,
    substring,
    try_multiply,
    when,
)

from pixelyard.schemas import IMAGE_STRUCT
from pixelyard.session import new_scratch_folder
from pixelyard.sources import hadoop

JAR_CONFIG_KEY = "spark.pixelyard.jar"
JPEG_QUALITY = 95
# EXIF orientations at or above this value swap height and width.
MIN_TRANSPOSED_ORIENTATION = 5

# Magic bytes and file extensions for each supported format.
SIGNATURES = {"jpeg": b"\xff\xd8\xff", "png": b"\x89PNG\r\n\x1a\n", "bmp": b"BM"}
EXTENSIONS = {"jpeg": "jpg|jpeg", "png": "png", "bmp": "bmp"}

_UDF_TYPES = {
    "Decode": IMAGE_STRUCT,
    "DecodeSize": IMAGE_STRUCT,
    "DecodeResized": IMAGE_STRUCT,
    "Encode": "binary",
    "Orientation": "int",
    "Upright": IMAGE_STRUCT,
    "Crop": IMAGE_STRUCT,
    "Resize": IMAGE_STRUCT,
    "ThreeChannels": IMAGE_STRUCT,
    "ChannelSums": "array<bigint>",
    "ToJson": "string",
}
_lock = threading.Lock()
_jar_by_app_id: dict[str, str] = {}
_registered_sessions: WeakSet[SparkSession] = WeakSet()


def content_format(content: Column) -> Column:
    """Detect ``jpeg``, ``png`` or ``bmp`` from magic bytes; null if unknown. The rest of the file is not validated."""
    return coalesce(
        *(
            when(substring(content, 1, len(magic)) == magic, fmt)
            for fmt, magic in SIGNATURES.items()
        )
    )


def extension_format(name: Column) -> Column:
    """Infer ``jpeg``, ``png`` or ``bmp`` from the file extension; null if unknown."""
    return coalesce(
        *(
            when(name.rlike(rf"(?i)\.({pattern})\z"), fmt)
            for fmt, pattern in EXTENSIONS.items()
        )
    )


def is_valid_image(image: Column) -> Column:
    """Whether the picture has a positive size, a known channel count and exactly the bytes for them."""
    num_pixels = image["height"].cast("bigint") * image["width"]
    has_valid_shape = (
        (image["height"] > 0) & (image["width"] > 0) & image["channels"].isin(1, 3, 4)
    )
    has_valid_length = octet_length(image["data"]) == try_multiply(
        num_pixels, image["channels"]
    )
    return coalesce(has_valid_shape & has_valid_length, lit(False))


def _check_size(height: Column | int, width: Column | int) -> None:
    if any(isinstance(dim, int) and dim < 1 for dim in (height, width)):
        raise ValueError(f"A picture needs a positive size, got {height} x {width}")


class ImageFunctions:
    """Image UDFs for a Spark session. Input images must be valid or null; null inputs return null."""

    def __init__(self, spark: SparkSession):
        install_udfs(spark)

    def decode(
        self,
        content: Column,
        size: tuple[int, int] | None = None,
        auto_orient: bool = False,
    ) -> Column:
        """Decode a complete JPEG, PNG or BMP file to a BGR image; return null for any other content.

        If ``size`` is set, the file is resized in strips, so its resolution is not limited. Otherwise, pixel data over
        the 2 GB limit for a single value fails the task. ``auto_orient`` applies a JPEG's EXIF orientation.
        """
        orientation = self.orientation(content) if auto_orient else lit(1)
        if size is None:
            image = self._call("Decode", content, content_format(content))
        else:
            _check_size(*size)
            dims = (
                when(orientation >= MIN_TRANSPOSED_ORIENTATION, swapped).otherwise(dim)
                for dim, swapped in (size, size[::-1])
            )
            image = self._call("DecodeResized", content, content_format(content), *dims)
        return self._call("Upright", image, orientation) if auto_orient else image

    def measure(self, content: Column) -> Column:
        """Return the image dimensions. Like ``decode``, but supports files of any size and leaves ``data`` null."""
        return self._call("DecodeSize", content, content_format(content))

    def orientation(self, content: Column) -> Column:
        """Return a JPEG file's EXIF orientation (1 to 8), defaulting to 1 for any file without one."""
        return self._call("Orientation", content)

    def crop(
        self, image: Column, top: Column, left: Column, height: Column, width: Column
    ) -> Column:
        """Crop the image to a rectangle, which must be within its bounds."""
        return self._call(
            "Crop", image, *(value.cast("int") for value in (top, left, height, width))
        )

    def encode(
        self, image: Column, file_format: Column, quality: int = JPEG_QUALITY
    ) -> Column:
        """Encode the image as a three-channel file; return null if the format cannot represent it."""
        return self._call(
            "Encode", self.three_channels(image), file_format, lit(quality)
        )

    def resize(
        self, image: Column, height: Column | int, width: Column | int
    ) -> Column:
        """Resize to ``height`` rows and ``width`` columns using area interpolation, rounding half up."""
        _check_size(height, width)
        return self._call("Resize", image, lit(height), lit(width))

    def three_channels(self, image: Column) -> Column:
        """Convert to three channels by replicating greyscale or dropping alpha without blending."""
        return self._call("ThreeChannels", image)

    def model_input(
        self, image: Column, height: Column | int, width: Column | int
    ) -> Column:
        """Resize the image, convert it to three channels and return its pixel bytes."""
        return self.three_channels(self.resize(image, height, width))["data"]

    def channel_sums(self, image: Column) -> Column:
        """Return an array with the sum of each channel's values."""
        return self._call("ChannelSums", image)

    def to_json(self, image: Column) -> Column:
        """Serialize the pixel values as nested JSON arrays in HWC order."""
        return self._call("ToJson", image)

    @staticmethod
    def _call(udf_name: str, *args: Column) -> Column:
        return call_udf(f"pixelyard_{udf_name}", *args)


def build_jar(spark: SparkSession) -> bytes:
    """Compile the UDFs into a JAR using the session's JDK and Spark classpath."""
    get_property = spark._jvm.java.lang.System.getProperty
    class_path = get_property("java.class.path").split(os.pathsep)
    required_jars = [
        entry
        for entry in class_path
        if Path(entry).name.startswith(("spark-", "scala-library"))
    ]
    command = [
        str(Path(get_property("java.home"), "bin", "java")),
        "-XX:TieredStopAtLevel=1",
        "-Xlog:disable",
        *("--class-path", os.pathsep.join(required_jars or class_path)),
        str(Path(__file__).with_name("Pictures.java")),
    ]
    result = subprocess.run(command, capture_output=True, check=False)
    if result.returncode != 0:
        raise RuntimeError(
            f"Cannot compile the picture UDFs; set {JAR_CONFIG_KEY}.\n{result.stderr.decode()}"
        )
    return result.stdout


def install_udfs(spark: SparkSession) -> None:
    """Register the UDFs and distribute them to the executors, once per session."""
    with _lock:
        if spark not in _registered_sessions:
            _register(spark)
            _registered_sessions.add(spark)


def _register(spark: SparkSession) -> None:
    app_id = spark.sparkContext.applicationId
    jar = spark.conf.get(JAR_CONFIG_KEY, None) or _jar_by_app_id.get(app_id)
    if jar is None:
        folder = new_scratch_folder(spark, "udfs")
        name = f"pixelyard-{uuid.uuid4().hex}.jar"
        hadoop.write_bytes(spark, f"{folder}/{name}", build_jar(spark))
        # The class loader cannot open every URI that Spark can, so use the local copy from SparkFiles.
        spark.sparkContext.addFile(quote(f"{folder}/{name}", safe=":/@"))
        jar = _jar_by_app_id[app_id] = SparkFiles.get(name)
    spark.sql(f'ADD JAR "{jar}"')
    for udf_name, return_type in _UDF_TYPES.items():
        spark.udf.registerJavaFunction(
            f"pixelyard_{udf_name}",
            f"pixelyard.functions.Pictures${udf_name}",
            return_type,
        )
