"""Encode, decode and convert scoring requests and responses, independently of any model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    inline,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    when,
)

from pixelyard.functions import payloads
from pixelyard.functions.arrays import array_sum
from pixelyard.functions.pictures import ImageFunctions, is_valid_image
from pixelyard.functions.replies import decode_response
from pixelyard.functions.scores import class_label
from pixelyard.operators.images import filter_valid_images
from pixelyard.operators.ordered import BLOCKS_PER_PARTITION, OrderedGroups, position
from pixelyard.operators.partitioning import (
    REPARTITIONED_METADATA,
    gathered,
    spread,
    with_column_computed_once,
    deduplicate_wide_rows,
)
from pixelyard.session import checkpoint


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests by ``request_id``.

    Apply this after the payload has been parsed and dropped: parsing a few duplicates is much cheaper than
    shuffling every payload.
    """
    return df.dropDuplicates(["request_id"])


def encode_requests(images: DataFrame) -> DataFrame:
    """Encode each image as a single-image request. The payload is null for invalid images."""
    image = col("image")
    payload = payloads.encode_request(
        ImageFunctions(images.sparkSession), when(is_valid_image(image), image)
    )
    return spread(images).select(
        "image_id", payload.alias("payload", metadata=REPARTITIONED_METADATA)
    )


def encode_batch_requests(images: DataFrame, batch_size: int = 4) -> DataFrame:
    """Group valid images of the same shape into batch requests, ordered by ``image_id``.

    Only the IDs are ranked, to split each shape into blocks of whole batches. Pixel data is then shuffled once, by
    block. The total number of block boundaries is only a few per shuffle partition, which bounds the broadcast size.
    """
    shape_columns = ["height", "width", "channels"]
    valid_images = filter_valid_images(images).select(
        "image_id", "image", *(f"image.{name}" for name in shape_columns)
    )
    image_shapes = checkpoint(gathered(valid_images.drop("image")))
    n_blocks = BLOCKS_PER_PARTITION * int(
        images.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_block = batch_size * (image_shapes.count() // (n_blocks * batch_size) + 1)
    ranked = (
        OrderedGroups.by_range(image_shapes, shape_columns, ["image_id"])
        .scan(nth=position())
        .rows
    )
    boundaries = (
        ranked.filter(col("nth") % rows_per_block == 0)
        .groupBy(*shape_columns)
        .agg(collect_list("image_id").alias("cuts"))
    )
    block_id = array_size(F.filter("cuts", lambda boundary: boundary < col("image_id")))
    batches = (
        valid_images.join(broadcast(boundaries), shape_columns, "left")
        .select(*valid_images.columns, block_id.alias("block"))
        .withColumn(
            "nth",
            row_number().over(
                Window.partitionBy(*shape_columns, "block").orderBy("image_id")
            ),
        )
        .groupBy(*shape_columns, "block", floor((col("nth") - 1) / batch_size))
        .agg(sort_array(collect_list(struct("image_id", "image"))).alias("members"))
    )
    return batches.select(
        col("members")[0]["image_id"].alias("request_id"),
        *shape_columns,
        array_size("members").alias("n_images"),
        array_join(col("members.image_id").cast("array<string>"), ",").alias(
            "image_ids"
        ),
        payloads.encode_batch_request(
            ImageFunctions(images.sparkSession), col("members.image")
        ).alias("payload"),
    )


def describe_requests(requests: DataFrame) -> DataFrame:
    """Report whether each payload is a rectangular array of rank 2 to 4 and, if so, its shape and value statistics."""
    decoded = with_column_computed_once(
        spread(requests), "tensor", payloads.decode_request(col("payload"))
    )
    values = col("tensor.values")
    request_stats = decoded.select(
        "request_id",
        col("tensor").isNotNull().alias("readable"),
        array_join(col("tensor.shape").cast("array<string>"), "x").alias("shape"),
        array_size(values).cast("bigint").alias("n_values"),
        array_min(values).alias("min_value"),
        array_max(values).alias("max_value"),
        array_sum(values).alias("sum_value"),
    )
    return deduplicate_requests(request_stats)


def to_chw_tensors(requests: DataFrame, scale: float = 1.0) -> DataFrame:
    """Convert each single-image request to a flat ``tensor`` with ``shape`` (1, channels, height, width)."""
    deduplicated = deduplicate_wide_rows(
        spread(requests.select("request_id", "payload")), "request_id"
    )
    decoded = with_column_computed_once(
        deduplicated, "picture", payloads.decode_request(col("payload"), ranks=(3, 2))
    )
    shape = col("picture.shape")
    channels = coalesce(get(shape, 2), lit(1))
    return decoded.filter(col("picture").isNotNull()).select(
        "request_id",
        array(lit(1), channels, shape[0], shape[1]).alias("shape"),
        payloads.to_chw_tensor(col("picture.values"), channels, scale).alias("tensor"),
    )


def explode_class_ids(predictions: DataFrame) -> DataFrame:
    """Explode ``class_ids`` into ``pos``, ``class_id`` and ``label``. A failed request keeps one row, at ``pos`` 0."""
    exploded = predictions.select(
        "*", posexplode_outer("class_ids").alias("pos", "class_id")
    ).drop("class_ids")
    return exploded.withColumns(
        {"pos": coalesce("pos", lit(0)), "label": class_label(col("class_id"))}
    )


def decode_replies(responses: DataFrame) -> DataFrame:
    """Decode each response ``body`` into one row per predicted class, or a single row with its ``error``."""
    decoded = responses.select("*", inline(array(decode_response(col("body"))))).drop(
        "body"
    )
    return explode_class_ids(decoded)
