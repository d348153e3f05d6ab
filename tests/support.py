"""Test helpers for comparing results and building small input datasets."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelyard.schemas import TABLE_SCHEMAS
from pixelyard.session import create_local_dataframe
from pixelyard.sources import hadoop

NAN, INF = math.nan, math.inf
# Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(seconds=0, days=0):
    """Return the timestamp at the given offset from 2025-01-01 00:00."""
    return datetime(2025, 1, 1) + timedelta(days=days, seconds=seconds)


def create_table_df(spark, table_name, rows):
    """Create a DataFrame from rows using the named input table's schema."""
    return create_local_dataframe(spark, rows, TABLE_SCHEMAS[table_name])


def write_rows(folder, table_name, rows):
    """Append rows to a table in the folder as a new Parquet file. Requires an active SparkSession."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    records = [dict(zip(schema.names, row)) for row in rows]
    write_arrow(
        folder, table_name, pa.Table.from_pylist(records, to_arrow_schema(schema))
    )


def write_arrow(folder, table_name, arrow_table):
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so a running stream never sees a partial file.
    pq.write_table(arrow_table, table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def read_rows(folder, table_name):
    """Read a table as a list of dicts without using Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder, sql):
    """Run a DuckDB query over the tables in a folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual = sorted(
        (
            tuple(row)
            for row in (actual if isinstance(actual, list) else actual.collect())
        ),
        key=_sort_key,
    )
    expected = sorted((tuple(row) for row in expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result_df, folder, sql):
    columns, rows = run_sql(folder, sql)
    assert result_df.columns == columns, f"{result_df.columns} are not {columns}"
    assert_rows(result_df, rows)


def write_tree(root, files):
    """Write files under the root directory from a mapping of relative path to bytes."""
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return root


def tree(root):
    """Return the contents of every file under the root directory, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


@contextmanager
def stopping_before_commit(folder_name):
    """Inject a failure between the named table's data write and its commit, and assert that the block raises it."""
    original_write_bytes = hadoop.write_bytes

    def fail_on_commit(spark, location, content):
        if f"/{folder_name}/commit=" in location:
            raise OSError("stopped for the test")
        original_write_bytes(spark, location, content)

    write_patch = mock.patch.object(hadoop, "write_bytes", fail_on_commit)
    with write_patch, pytest.raises(Exception, match="stopped for the test"):
        yield
