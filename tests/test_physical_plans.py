"""Test physical plans when no input is small enough to trigger a broadcast or an extra repartition."""

import re

import pytest

from pixelyard.operators.images import (
    decode_images_sorted,
    assign_file_splits,
    with_pixel_checksums,
)
from pixelyard.operators.manifest import filter_image_names, get_labelled_files
from pixelyard.operators.partitioning import deduplicate_wide_rows
from pixelyard.queries import evaluation, images, serving, tracking
from pixelyard.sources.file_tree import list_label_folders
from pixelyard.sources.inputs import read_table
from tests.support import assert_rows


@pytest.fixture
def plan(spark, odd_tables, as_if_large, settings):
    settings("spark.sql.files.openCostInBytes", "1")
    settings("spark.sql.maxMetadataStringLength", "1000")
    return (
        lambda query: query(spark, odd_tables)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize(
    "query, heavy",
    [
        (images.stratified_split, "content"),
        (images.split_counts, "content"),
        (tracking.resolve_model_version, "payload"),
        (tracking.project_run_params, "history"),
        (serving.reply_latency_approx, "payload"),
    ],
)
def test_unused_large_column_is_pruned(plan, query, heavy):
    read_schemas = re.findall(r"ReadSchema: (.*)", plan(query))
    assert read_schemas and not any(f"{heavy}:" in schema for schema in read_schemas)


def test_partitioned_write_sorts_before_decoding(spark, odd_tables, tmp_path):
    files_df = assign_file_splits(
        get_labelled_files(read_table(spark, odd_tables, "image_files"))
    )
    decoded_df = with_pixel_checksums(
        decode_images_sorted(files_df, (2, 2), ["split", "label"])
    )
    table_clauses = f"USING parquet PARTITIONED BY (split, label) LOCATION '{tmp_path}'"
    spark.sql(
        f"CREATE TABLE prepared ({decoded_df.schema.toNullable().toDDL()}) {table_clauses}"
    )
    [[plan_text]] = spark.sql(
        "EXPLAIN INSERT INTO prepared BY NAME SELECT * FROM {rows}", rows=decoded_df
    ).collect()
    assert plan_text.count("pixelyard_Decode") == 1 and plan_text.index(
        "pixelyard_Decode"
    ) < plan_text.index("Sort [")


def test_metric_and_lifecycle_filters_are_pushed_down(plan):
    pushed_filters = " ".join(
        re.findall(r"PushedFilters: (.*), ReadSchema", plan(tracking.best_run))
    )
    assert (
        "In(metric_name, [test_acc,val_acc])" in pushed_filters
        and "EqualTo(lifecycle_stage,active)" in pushed_filters
    )


def test_environment_and_label_filters_are_pushed_down(plan):
    def read_filtered_files(spark, folder):
        return filter_image_names(
            get_labelled_files(read_table(spark, folder, "image_files")),
            "prod",
            ["Cat", "Dog"],
        )

    [pushed_filters] = re.findall(
        r"PushedFilters: (.*), ReadSchema", plan(read_filtered_files)
    )
    assert all(
        f"StringStartsWith(path,dbfs:/mnt/prod/images/{label}/)" in pushed_filters
        for label in ("Cat", "Dog")
    )


def test_file_sizes_are_fetched_after_repartitioning_names(plan):
    plan_text = plan(
        lambda spark, folder: list_label_folders(spark, folder, "dev", ["Cat"])
    )
    assert (
        plan_text.index("ArrowEvalPython [status")
        < plan_text.index("Exchange")
        < plan_text.index("MapInArrow")
    )


def test_only_duplicate_request_payloads_are_shuffled(spark, tables, plan):
    def deduplicate_requests(spark, folder):
        return deduplicate_wide_rows(
            read_table(spark, folder, "score_requests"), "request_id"
        )

    unique_branch, duplicate_branch = re.split(
        r"\n   [:+]- ", plan(deduplicate_requests)
    )[1:]
    assert unique_branch.index("payload:string") < unique_branch.index("Exchange")
    assert (
        duplicate_branch.index("Exchange")
        < duplicate_branch.index("Filter")
        < duplicate_branch.index("payload:string")
    )
    assert_rows(
        deduplicate_requests(spark, tables),
        read_table(spark, tables, "score_requests").distinct().collect(),
    )


def test_batch_encoding_shuffles_pixels_once(plan):
    plan_text = plan(serving.encode_batch_requests)
    assert plan_text[: plan_text.index("FileScan")].count("Exchange") == 1


@pytest.mark.parametrize(
    "query", [tracking.run_leaderboard, evaluation.worst_predictions]
)
def test_top_k_applies_partial_limit_before_shuffle(plan, query):
    assert re.search(r"WindowGroupLimit .*, Partial", plan(query))


@pytest.mark.parametrize(
    "query", [tracking.best_run, tracking.latest_metrics, tracking.best_epoch]
)
def test_top_row_per_group_uses_aggregate_instead_of_window(plan, query):
    assert "Window" not in plan(query)


@pytest.mark.parametrize(
    "query, step",
    [
        (images.flag_bad_images, "pixelyard_Decode"),
        (images.corpus_health_report, "pixelyard_Decode"),
        (evaluation.worst_predictions, "pixelyard_Resize"),
        (evaluation.worst_predictions, "ArrowEvalPython"),
        (serving.predict_labels, "pixelyard_ToJson"),
        (serving.predict_labels, "Exchange"),
        (serving.decode_request, "Exchange"),
    ],
)
def test_expensive_operation_appears_once_in_plan(plan, query, step):
    assert plan(query).count(step) == 1
