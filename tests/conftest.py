import os

import pytest

from pixelyard.session import build_session
from tests.odd_tables import generate_edge_case_rows
from tests.support import LARGE_DATA_CONF, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared folder")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # This time zone enters daylight saving time within the data's date range, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _generated_tables_path(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tables():
    """Return the directory of the generated tables."""
    return _generated_tables_path("sf0.01")


@pytest.fixture(scope="session")
def larger_tables():
    """Return the directory of generated tables large enough to evaluate an estimate or a trained model."""
    return _generated_tables_path("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    """Write small edge-case tables with ties, duplicates, hot keys and nulls, and return their directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in generate_edge_case_rows().items():
        write_rows(data_dir, table, rows[::2])
        write_rows(data_dir, table, rows[1::2])
    return str(data_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    for key, value in LARGE_DATA_CONF.items():
        settings(key, value)
