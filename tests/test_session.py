"""Tests for running with executors that are separate from the driver and can fail."""

import subprocess
import sys
import threading
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

import pixelyard
from pixelyard.queries import serving, tracking
from pixelyard.session import new_scratch_folder, get_shared_folder
from tests.support import assert_rows

# The first attempt of every write task fails after its files are written. The package is only on the
# driver's Python path.
RETRIED_JOB = """
import sys
from pathlib import Path

sys.path.insert(0, sys.argv[1])

from pyspark import TaskContext

from pixelyard.plans import prepare
from pixelyard.session import build_session
from tests.brute_force import noise, png
from tests.support import tree, write_tree


def fail_once(batches):
    yield from batches
    if TaskContext.get().attemptNumber() == 0:
        Path("failed").touch()
        raise OSError("executor lost")


spark = build_session("local[2, 2]", {"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": "shared"})
prepare.gathered = lambda report: report.mapInArrow(fail_once, report.schema)
files = {f"Cat/{number}.jpg": png(noise(2, 2, seed=number)) for number in range(10)}
root = write_tree(Path("images").absolute(), files)
report = prepare.preprocess_folders(spark, "dev", str(root)).files

assert Path("failed").exists()
assert [row.status for row in report.collect()] == ["written"] * 10
assert sorted(tree(root / "Preprocessed").values()) == sorted(files.values())
"""


def test_retried_tasks_write_each_file_once_without_package_on_executor_path(tmp_path):
    repo_root = Path(pixelyard.__file__).parents[1]
    job = subprocess.run(
        [sys.executable, "-c", RETRIED_JOB, str(repo_root)],
        cwd=tmp_path,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert job.returncode == 0, job.stderr[-3000:]


@contextmanager
def losing_shuffle_output(spark, times):
    """Simulate executor loss by unregistering all shuffle output whenever a new stage has pending tasks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_stage_ids = set()

    def inject_shuffle_loss():
        while len(affected_stage_ids) < times and not stop_event.wait(0.005):
            for stage in filter(
                None,
                map(
                    status_tracker.getStageInfo,
                    set(status_tracker.getActiveStageIds()) - affected_stage_ids,
                ),
            ):
                if (
                    stage.numTasks - stage.numCompletedTasks
                    > spark.sparkContext.defaultParallelism
                ):
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                    affected_stage_ids.add(stage.stageId)
                    break

    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "query", [tracking.register_model_versions, serving.flag_bad_requests]
)
def test_lost_shuffle_output_does_not_affect_results(spark, tables, settings, query):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings(
        "spark.sql.shuffle.partitions", str(3 * spark.sparkContext.defaultParallelism)
    )
    with losing_shuffle_output(spark, times=2):
        result = query(spark, tables).collect()
    assert_rows(result, query(spark, tables).collect())


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = new_scratch_folder(spark, "test")
    second = new_scratch_folder(spark, "test")
    assert first != second and first.startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host:443"])
def test_cluster_requires_checkpoint_dir(master):
    no_checkpoint_dir = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(
            mock.Mock(**no_checkpoint_dir, **{"sparkContext.master": master})
        )
