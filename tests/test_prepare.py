"""Tests for the preprocessing jobs on real folders and file tables. All corrupt files are synthetic."""

import os
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pixelyard.learning.models import LinearModel, ModelInput, ServedModel
from pixelyard.operators.manifest import get_labelled_files, scan_image_files
from pixelyard.operators.splits import SplitRule
from pixelyard.plans import normalize, prepare, score, sync
from pixelyard.queries import evaluation, images, streams
from pixelyard.sources.file_tree import FileSystemClient, read_label_folders
from pixelyard.sources.inputs import read_table, table_path
from tests import brute_force
from tests.brute_force import (
    to_pixel_array,
    as_struct,
    bmp,
    md5,
    noise,
    png,
    make_png_file,
    three_channels,
)
from tests.odd_tables import EDGE_CASE_NAMES
from tests.support import assert_rows, create_table_df, read_rows, tree, write_tree
from tests.test_pictures import decode, encode

NAMES = [
    *EDGE_CASE_NAMES,
    "x" * 251 + ".jpg",
    "z.jpg.gz",
    *(f"{number}.jpg" for number in range(6)),
]


@pytest.fixture
def folders(tmp_path):
    files = {
        f"Cat/{name}": png(noise(2, 3, seed=index)) for index, name in enumerate(NAMES)
    }
    files |= {
        "Dog/0.jpg": bmp(noise(4, 1)),
        "Dog/empty.jpg": b"",
        "Dog/junk.jpg": b"junk",
    }
    files |= dict.fromkeys(["0.jpg", "Cat/old/0.jpg", "Rabbit/0.jpg"], png(noise(1, 1)))
    return write_tree(tmp_path / "dev", files)


def test_listing_includes_empty_and_hidden_files_but_skips_subfolders(spark, folders):
    manifest_df = scan_image_files(
        read_label_folders(spark, str(folders), "dev", ["Cat", "Dog", "Absent"])
    )
    paths = [
        path
        for label in ("Cat", "Dog")
        for path in (folders / label).iterdir()
        if path.is_file()
    ]
    expected = [
        (path.parent.name, path.name, path.stat().st_size, "jpg" in path.name)
        for path in paths
    ]
    assert_rows(manifest_df.select("label", "name", "size_bytes", "accepted"), expected)
    with pytest.raises(ValueError, match="other than Preprocessed"):
        read_label_folders(spark, str(folders), "dev", ["Preprocessed"])


def test_preprocess_folders_is_idempotent(spark, folders):
    source_files = tree(folders)
    names_by_label = {
        "Cat": [name for name in NAMES if "jpg" in name],
        "Dog": ["0.jpg", "empty.jpg", "junk.jpg"],
    }
    expected = {
        f"{split}/{label}/{name}": source_files[f"{label}/{name}"]
        for label in names_by_label
        for name, split in brute_force.expected_splits(
            label, names_by_label[label], Fraction(1, 4), Fraction(1, 10), seed=3
        ).items()
        if name not in ("empty.jpg", "junk.jpg")
    }
    for _ in range(2):
        rule = SplitRule(test_size=0.25, val_size=0.1, seed=3)
        result = prepare.preprocess_folders(
            spark, "dev", str(folders.parent / "{env}"), rule=rule
        )
        assert tree(folders / "Preprocessed") == expected
    assert sorted(os.listdir(folders)) == [
        "0.jpg",
        "Cat",
        "Dog",
        "Preprocessed",
        "Rabbit",
        "_preparation",
    ]
    assert_rows(
        result.counts, [("dev", "Cat", 16, 10, 2, 4), ("dev", "Dog", 3, 1, 1, 1)]
    )
    failed_df = result.files.filter(col("status") != "written").select(
        "name", "status", "out_path"
    )
    assert_rows(
        failed_df,
        [("empty.jpg", "undecodable", None), ("junk.jpg", "undecodable", None)],
    )


def test_splits_stay_disjoint_after_files_are_added(spark, tmp_path):
    def preprocess_and_verify(n_files):
        write_tree(
            tmp_path,
            {f"Cat/{number}.jpg": png(noise(1, 1)) for number in range(n_files)},
        )
        result = prepare.preprocess_folders(spark, "dev", str(tmp_path))
        root = Path(result.root.removeprefix("file:"))
        written_paths = [
            (f"Preprocessed/{path}",) for path in tree(root / "Preprocessed")
        ]
        assert len(written_paths) == n_files
        assert_rows(result.files.select("out_path"), written_paths)
        return root

    assert [preprocess_and_verify(n_files) for n_files in (100, 150, 150)] == [
        tmp_path,
        tmp_path / "tree-2",
        tmp_path / "tree-2",
    ]
    assert len(tree(tmp_path / "Preprocessed")) == 100


def test_very_large_image_is_written_resized_and_scored(spark, tmp_path):
    half_white_png = make_png_file(
        12_000, [bytes(1500)] * 6000 + [b"\xff" * 1500] * 6000, 1, 0
    )
    files_df = create_table_df(
        spark,
        "image_files",
        [("dbfs:/mnt/dev/images/Cat/huge.jpg", None, half_white_png)],
    )
    report_df = prepare.preprocess_images(
        get_labelled_files(files_df), str(tmp_path), str(tmp_path / "report"), "dev"
    ).files
    assert_rows(
        report_df.select("status", "height", "width"), [("written", 12_000, 12_000)]
    )
    [resized] = prepare.preprocess_to_table(
        get_labelled_files(files_df), str(tmp_path / "table"), height=3, width=1
    ).collect()
    assert to_pixel_array(resized.image)[:, 0, 0].tolist() == [0, 128, 255]
    brightness_model = LinearModel(
        ModelInput("keras", 2, 1, 3), np.eye(6)[[0, 3]], np.zeros(2)
    )
    scored_df = score.score_image_files(
        files_df, ServedModel("m", 1, "m", brightness_model), str(tmp_path / "scores")
    )
    assert_rows(scored_df.select("predicted_label", "error"), [("Dog", None)])


def test_rewrite_options_apply_orientation_and_reencode_by_extension(spark, tmp_path):
    rotated_jpeg = brute_force.with_orientation(
        encode(spark, [noise(4, 6)], "jpeg")[0], 6
    )
    write_tree(
        tmp_path,
        {"Cat/sideways.jpg": rotated_jpeg, "Cat/alpha.jpg": png(noise(2, 5, 4))},
    )
    prepare.preprocess_folders(
        spark,
        "dev",
        str(tmp_path),
        rewriting=prepare.Rewriting(upright=True, reencode=True),
    )
    written = [
        next(tmp_path.glob(f"Preprocessed/*/Cat/{name}.jpg")).read_bytes()
        for name in ("sideways", "alpha")
    ]
    assert all(
        content.startswith(b"\xff\xd8") and b"Exif" not in content
        for content in written
    )
    assert [pixels.shape for pixels in decode(spark, written)] == [(6, 4, 3), (2, 5, 3)]


def test_normalize_folder_is_idempotent(spark, tmp_path):
    [jpeg] = encode(spark, [noise(5, 3)], "jpeg")
    files = {
        "a/b/_turned.PNG": brute_force.with_orientation(jpeg, 7),
        "grey.bmp": png(noise(2, 2, 1)),
    }
    write_tree(tmp_path / "in", files | {"a/notes.txt": jpeg, "a/empty.jpg": b""})
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    for _ in range(2):
        report_df = normalize.normalize_folder(spark, source, output)
        assert {
            path
            for path in tree(tmp_path / "out")
            if not path.startswith(normalize.REPORT_FOLDER)
        } == set(files)

    def compute_image_stats(pixels):
        rows, columns = ((side + 1) // 2 for side in pixels.shape[:2])
        quadrants = (
            pixels[:rows, :columns],
            pixels[:rows, -columns:],
            pixels[-rows:, :columns],
        )
        return (
            *pixels.shape,
            pixels[:, :, 2].mean(),
            *(quadrant.mean() for quadrant in quadrants),
        )

    expected = {
        "a/b/_turned.PNG": (
            "written",
            7,
            "png",
            *compute_image_stats(brute_force.upright(decode(spark, [jpeg])[0], 7)),
        ),
        "grey.bmp": (
            "written",
            1,
            "bmp",
            *compute_image_stats(three_channels(noise(2, 2, 1))),
        ),
        "a/notes.txt": ("unknown_extension", *[None] * 9),
        "a/empty.jpg": ("undecodable", *[None] * 9),
    }
    expected = [(f"file:{source}/{path}", *row) for path, row in expected.items()]
    assert_rows(normalize.measure_normalized(report_df, output), expected)
    with pytest.raises(ValueError, match="outside the input"):
        normalize.normalize_folder(spark, source, f"{source}/out")


def test_file_deleted_after_listing_is_reported_as_unreadable(spark, folders, tmp_path):
    labelled_df = read_label_folders(spark, f"{folders}/Cat/..", "dev", ["Dog"])
    (folders / "Dog/empty.jpg").unlink()
    report_df = prepare.preprocess_images(
        labelled_df, f"{folders}/../out", str(tmp_path / "report"), "dev"
    ).files
    expected = [
        ("0.jpg", "written"),
        ("empty.jpg", "unreadable"),
        ("junk.jpg", "undecodable"),
    ]
    assert_rows(report_df.select("name", "status"), expected)


def test_file_system_client_supports_store_without_directories():
    client = FileSystemClient()
    client.write("mock://", "a b%20.jpg", b"bytes")
    assert client.read("mock:///a b%20.jpg") == b"bytes"
    assert list(client.list("mock:///")) == [("a b%20.jpg", True)]
    assert (
        client.status("mock:///a b%20.jpg")[0] == 5
        and client.status("mock:///gone") is None
    )


def test_resized_files_are_encoded_by_extension(spark, folders, tmp_path):
    result = prepare.preprocess_folders(
        spark, "dev", str(folders), str(tmp_path / "out"), ["Cat"], size=(5, 7)
    )
    assert_rows(
        result.files.select("status", "height", "width").distinct(), [("written", 5, 7)]
    )
    written = {
        Path(path).name: content
        for path, content in tree(tmp_path / "out/Preprocessed").items()
    }
    assert written["0.jpg"].startswith(b"\xff\xd8") and written["f.jpg.bak"].startswith(
        b"\x89PNG"
    )


@pytest.mark.parametrize(
    "sizes", [(0, 0.2), (0.2, -0.1), (1, 0.2), (0.5, 0.5), (float("nan"), 0.2)]
)
def test_split_rule_rejects_invalid_fractions(sizes):
    with pytest.raises(ValueError, match="fractions"):
        SplitRule(*sizes)


def test_rejects_path_traversal_outside_output_root(spark, tmp_path):
    files_df = create_table_df(
        spark,
        "image_files",
        [("dbfs:/mnt/../images/Cat/0.jpg", None, png(noise(1, 1)))],
    )
    result = prepare.preprocess_images(
        get_labelled_files(files_df),
        str(tmp_path / "out/{env}"),
        str(tmp_path / "report"),
    )
    assert_rows(result.files.select("status", "out_path"), [("write_failed", None)])
    assert os.listdir(tmp_path) == ["report"]


def test_failed_writes_are_reported_and_excluded_from_output(spark, tmp_path):
    too_wide_for_jpeg = as_struct(noise(1, 70_000, 1))
    image_rows = [
        (1, "Cat", as_struct(noise(2, 2))),
        (2, "Dog", too_wide_for_jpeg),
        (3, "Dog", as_struct(noise(2, 2))),
    ]
    (tmp_path / "Preprocessed/Test/Cat/1.jpg").mkdir(parents=True)
    report_df = prepare.write_split_images(
        create_table_df(spark, "image_arrays", image_rows), str(tmp_path)
    )
    statuses_df = report_df.select("image_id", "status", col("detail").isNotNull())
    assert_rows(
        statuses_df,
        [(1, "write_failed", True), (2, "write_failed", True), (3, "written", False)],
    )
    assert_rows(
        prepare.read_written_images(report_df, str(tmp_path)).select("image_id"), [(3,)]
    )
    assert [Path(path).name for path in tree(tmp_path / "Preprocessed")] == ["3.jpg"]


def test_prepared_table_is_overwritten_and_partitioned_by_split_and_label(
    spark, folders, tmp_path
):
    labelled_df = read_label_folders(spark, str(folders), "dev", ["Cat", "Dog"])
    root = str(tmp_path / "table")
    for _ in range(2):
        prepare.preprocess_to_table(
            labelled_df, root, "dev", ["Dog"], height=2, width=3
        )
    rows_by_name = {
        row.name: row for row in prepare.prepared_table(spark, root).read().collect()
    }
    assert (
        prepare.prepared_table(spark, root).read().count() == 3
        and rows_by_name["junk.jpg"].status == "undecodable"
    )
    np.testing.assert_array_equal(
        to_pixel_array(rows_by_name["0.jpg"].image),
        brute_force.resize(noise(4, 1), 2, 3),
    )
    assert list(Path(root).glob("*/split=Train/label=Dog/*.parquet"))


def test_refresh_split_assignments_is_idempotent(spark, odd_tables, tmp_path):
    labelled_df = get_labelled_files(read_table(spark, odd_tables, "image_files"))
    assignments = prepare.assignments_table(spark, str(tmp_path))
    prepare.refresh_split_assignments(
        labelled_df.filter(col("name") < "5"), assignments
    )
    for expected_actions in ({"added", "moved", "kept"}, {"kept"}):
        assert {
            row.action
            for row in prepare.refresh_split_assignments(
                labelled_df, assignments
            ).collect()
        } == expected_actions
    expected_df = images.stratified_split(spark, odd_tables).select(
        "env", "label", "name", "split"
    )
    assert_rows(assignments.read(), expected_df.collect())


def test_sync_table_is_idempotent(spark, odd_tables, tmp_path):
    file_table = sync.file_table(spark, str(tmp_path))
    file_table.adopt(table_path(odd_tables, "image_files"))
    first_sync_df = sync.sync_table(file_table)
    assert {row.action for row in sync.sync_table(file_table).collect()} == {
        "same",
        "prod_only",
        "conflict",
    }
    prod_df = get_labelled_files(file_table.read()).filter(col("env") == "prod")
    actual_df = prod_df.select(
        "label", "name", F.md5("content"), "size_bytes", "modified_at"
    )
    assert_rows(actual_df, first_sync_df.drop("action").collect())


def test_sync_folders_upserts_new_and_newer_files(spark, tmp_path):
    write_tree(
        tmp_path / "dev/Cat", {"new": b"d", "newer": b"d", "older": b"d", "same": b""}
    )
    write_tree(
        tmp_path / "prod/Cat", {"own": b"p", "newer": b"p", "older": b"p", "same": b""}
    )
    for stale_path in ("prod/Cat/newer", "dev/Cat/older"):
        os.utime(tmp_path / stale_path, (0, 0))
    actions_df = sync.sync_folders(spark, str(tmp_path / "{env}"), ["Cat"]).select(
        "name", "action"
    )
    expected = {
        "new": "inserted",
        "newer": "updated",
        "older": "conflict",
        "same": "same",
        "own": "prod_only",
    }
    assert dict(actions_df.collect()) == expected
    assert tree(tmp_path / "prod/Cat") == {
        "new": b"d",
        "newer": b"d",
        "older": b"p",
        "same": b"",
        "own": b"p",
    }


@pytest.fixture(scope="module")
def decoded(spark, tables, tmp_path_factory):
    """Map each generated file's path to (is_jpeg, pixels), using Spark's built-in image source as the reference."""
    files = read_rows(tables, "image_files")
    folder = write_tree(
        tmp_path_factory.mktemp("files"),
        {str(index): row["content"] for index, row in enumerate(files)},
    )
    decoded_by_path = {
        row["path"]: (row["content"].startswith(b"\xff\xd8"), None) for row in files
    }
    for row in (
        spark.read.format("image")
        .load(str(folder))
        .select("image.*")
        .filter("height > 0")
        .collect()
    ):
        file = files[int(Path(row.origin).name)]
        is_jpeg, _ = decoded_by_path[file["path"]]
        if file["content"].endswith((b"\xff\xd9", b"IEND\xaeB`\x82")) or file[
            "content"
        ].startswith(b"BM"):
            pixels = np.frombuffer(row.data, np.uint8).reshape(
                row.height, row.width, -1
            )
            decoded_by_path[file["path"]] = is_jpeg, three_channels(pixels)
    return decoded_by_path


def test_decodes_generated_files(spark, tables, decoded):
    expected = [
        (
            (path, *[None] * 6, "undecodable")
            if pixels is None
            else (
                path,
                *pixels.shape[:2],
                None if is_jpeg else md5(pixels.tobytes()),
                *pixels.mean((0, 1)),
                None,
            )
        )
        for path, (is_jpeg, pixels) in decoded.items()
    ]
    assert_rows(images.decode_images(spark, tables).drop("format"), expected)
    assert_rows(
        images.flag_bad_images(spark, tables).select("path"),
        [row[:1] for row in expected if row[-1]],
    )


def index_labelled_images(decoded):
    parts_by_path = {path: path.split("/") for path in decoded}
    return {
        (parts[2], *parts[4:]): decoded[path]
        for path, parts in parts_by_path.items()
        if len(parts) == 6
    }


@pytest.mark.parametrize(
    "query, assigned",
    [
        (images.preprocess_images, images.stratified_split),
        (streams.preprocess_incremental, images.image_paths),
    ],
)
def test_preprocesses_generated_files(spark, tables, decoded, query, assigned):
    files = index_labelled_images(decoded)
    expected = []
    for env, label, name, split in (
        assigned(spark, tables).select("env", "label", "name", "split").collect()
    ):
        _, pixels = files[env, label, name]
        if label in ("Cat", "Dog") and pixels is None:
            expected.append((env, label, name, split, "undecodable", None, None, None))
        elif label in ("Cat", "Dog"):
            out_path = f"Preprocessed/{split}/{label}/{name}"
            expected.append(
                (env, label, name, split, "written", *pixels.shape[:2], out_path)
            )
    assert_rows(query(spark, tables), expected)


def test_resizes_generated_files(spark, tables, decoded):
    files = {
        key: file
        for key, file in index_labelled_images(decoded).items()
        if key[1] in ("Cat", "Dog") and "jpg" in key[2]
    }
    expected = []
    for (env, label, name), (is_jpeg, pixels) in files.items():
        split = brute_force.expected_splits(
            label, [key[2] for key in files if key[:2] == (env, label)]
        )[name]
        if pixels is None:
            expected.append((env, label, name, split, "undecodable", *[None] * 4))
        else:
            resized = brute_force.resize(pixels, 200, 200)
            checksum = None if is_jpeg else md5(resized.tobytes())
            expected.append(
                (env, label, name, split, "written", 200, 200, checksum, resized.mean())
            )
    assert_rows(images.preprocess_images_resized(spark, tables), expected)


def test_corpus_health_report_matches_generated_files(spark, tables, decoded):
    files = index_labelled_images(decoded)
    report_rows = images.corpus_health_report(spark, tables).collect()
    assert sum(row.n_files for row in report_rows) == len(files)
    for row in report_rows:
        stratum_files = [
            ("jpg" in name, *file)
            for (*stratum, name), file in files.items()
            if stratum == [row.env, row.label]
        ]
        categories = [
            (accepted, pixels is not None) for accepted, _, pixels in stratum_files
        ]
        usable = [
            (is_jpeg, *pixels.shape[:2])
            for accepted, is_jpeg, pixels in stratum_files
            if accepted and pixels is not None
        ]
        assert row[4:8] == tuple(
            map(
                categories.count,
                [(True, True), (True, False), (False, True), (False, False)],
            )
        )
        assert row.n_not_jpeg == sum(not is_jpeg for is_jpeg, *_ in usable)
        assert row.n_small == sum(min(size) < 200 for _, *size in usable)
        assert row.max_pixels == max(
            (height * width for _, height, width in usable), default=None
        )


def test_scores_generated_files(spark, tables, decoded):
    versions = [
        row
        for row in read_rows(tables, "model_versions")
        if row["model_name"] == "torch-catdog-model"
    ]
    latest = max(versions, key=lambda row: row["version"])
    [model] = [
        row
        for row in read_rows(tables, "model_artifacts")
        if row["model_uri"] == latest["model_uri"]
    ]

    def get_expected_prediction(pixels):
        if pixels is None:
            return None, "undecodable"
        features = (
            brute_force.resize(pixels, model["height"], model["width"])
            .transpose(2, 0, 1)
            .ravel()
        )
        return (
            "Dog" if np.argmax(np.array(model["weights"]) @ features) else "Cat"
        ), None

    expected = [
        (path, latest["version"], *get_expected_prediction(pixels))
        for path, (_, pixels) in decoded.items()
    ]
    assert_rows(evaluation.score_image_files(spark, tables), expected)


def test_resizes_edge_case_arrays(spark, odd_tables):
    expected = []
    for row in read_rows(odd_tables, "image_arrays"):
        for size in [(200, 200), (6, 8)]:
            if (pixels := to_pixel_array(row["image"])) is None:
                expected.append((row["image_id"], *size, None, None, None, "bad_image"))
            else:
                resized = brute_force.resize(pixels, *size)
                expected.append(
                    (
                        row["image_id"],
                        *resized.shape,
                        md5(resized.tobytes()),
                        int(resized.sum()),
                        None,
                    )
                )
    assert_rows(images.resize_images(spark, odd_tables), expected)


def test_writes_edge_case_arrays_as_jpeg(spark, odd_tables):
    valid_rows = [
        row
        for row in read_rows(odd_tables, "image_arrays")
        if to_pixel_array(row["image"]) is not None
    ]
    images_by_id = {
        row["image_id"]: row for row in valid_rows if row["label"] in ("Cat", "Dog")
    }
    written = images.write_split_images(spark, odd_tables).collect()
    assert sorted(row.image_id for row in written) == sorted(images_by_id)
    for row in written:
        pixels = three_channels(to_pixel_array(images_by_id[row.image_id]["image"]))
        names = [
            f"{image_id}.jpg"
            for image_id, image_row in images_by_id.items()
            if image_row["label"] == row.label
        ]
        split = brute_force.expected_splits(row.label, names)[f"{row.image_id}.jpg"]
        assert row[2:6] == (
            split,
            f"Preprocessed/{split}/{row.label}/{row.image_id}.jpg",
            *pixels.shape[:2],
        )
        assert (row.mean_blue, row.mean_red) == pytest.approx(
            pixels.mean((0, 1))[::2], abs=8
        )
