"""End-to-end tests that chain CLI commands into typical user workflows."""

import json
import re
from pathlib import Path

from pixelyard.cli import QUERIES, main
from pixelyard.sources.workspace import Workspace
from pixelyard.streaming.serving import served_predictions_table
from tests.brute_force import noise, png
from tests.support import assert_rows, at, tree, write_rows, write_tree


def run(command):
    main(command.split())


def test_docs_list_every_query():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        QUERIES
    )


def test_pipeline_from_image_folders_to_served_predictions(spark, tmp_path, capsys):
    pixels_by_label = {"Cat": noise(6, 8) // 4, "Dog": 255 - noise(6, 8) // 4}
    write_tree(
        tmp_path / "dev",
        {
            f"{label}/{i}.jpg": png(pixels_by_label[label])
            for label in pixels_by_label
            for i in range(5)
        },
    )
    image_args = f"--images {tmp_path}/{{env}}"
    workspace_args = f"--workspace {tmp_path} --env prod"

    run(f"sync {image_args}")
    run(f"prepare {image_args} --env prod --resize 4 4")
    run(f"prepare {image_args} --incremental")
    assert (
        len(tree(tmp_path / "prod/Preprocessed"))
        == len(tree(tmp_path / "dev/Preprocessed"))
        == 10
    )

    run(f"train {image_args} {workspace_args} --job-id first")
    capsys.readouterr()
    run(f"best-run {workspace_args} prod-catdog")
    assert "prod-catdog" in capsys.readouterr().out

    payloads = [
        json.dumps({"data": pixels.tolist()}) for pixels in pixels_by_label.values()
    ]
    write_rows(
        tmp_path,
        "score_requests",
        [
            (i, 1, "prod-catdog-model", at(), payload)
            for i, payload in enumerate(payloads)
        ],
    )
    run(
        f"serve {workspace_args} --tables {tmp_path} --model prod-catdog-model --deployment pets"
    )
    run(f"compact {workspace_args} pets")
    predictions = served_predictions_table(
        spark, Workspace(spark, str(tmp_path), "prod").folder("deployments/pets")
    )
    assert_rows(
        predictions.read().select("request_id", "label"), [(0, "Cat"), (1, "Dog")]
    )


def test_train_network_reuses_params_from_previous_run(spark, tmp_path):
    write_tree(
        tmp_path / "dev",
        {
            f"{label}/{i}.jpg": png(noise(4, 4))
            for label in ("Cat", "Dog")
            for i in range(5)
        },
    )
    write_rows(
        tmp_path,
        "run_params",
        [("old", "img_size", "64.0"), ("old", "optimizer", "SGD")],
    )
    for table in ("experiments", "runs", "run_metrics"):
        write_rows(tmp_path, table, [])
    store = Workspace(spark, str(tmp_path)).tracking.adopt(str(tmp_path))

    run(
        f"train-network --workspace {tmp_path} --images {tmp_path}/dev --like-run old --set dropout 0.5 --epochs 1"
    )
    logged_params = dict(
        store.params().filter("run_id <> 'old'").drop("run_id").collect()
    )
    assert (
        logged_params["img_size"],
        logged_params["optimizer"],
        logged_params["dropout"],
    ) == ("64", "sgd", "0.5")


def test_pipeline_from_existing_tables_to_release(spark, tables, tmp_path, capsys):
    path_args = f"--workspace {tmp_path} --tables {tables}"
    run(f"adopt {path_args}")
    run(f"--rows 500 release {path_args} --job-id first")
    assert "pets-nightly-model" in capsys.readouterr().out
    run(f"score {path_args} --version 1 --output {tmp_path}/replies")
    assert "Cat" in capsys.readouterr().out
    run(f"query split_counts --tables {tables} --output {tmp_path}/counts")
    assert spark.read.parquet(f"{tmp_path}/counts").filter("label = 'Cat'").count() == 2
