"""Tests for atomic writes to output tables."""

import pytest
from pyspark.sql.functions import raise_error

from pixelyard.session import create_local_dataframe
from pixelyard.sources import hadoop
from pixelyard.sources import table as tables
from pixelyard.sources.table import Table, overwrite_table
from tests.support import assert_rows

SCHEMA = "id int, word string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, key=["id"])


def words(spark, **id_by_word):
    return create_local_dataframe(
        spark, [(row_id, word) for word, row_id in id_by_word.items()], SCHEMA
    )


def test_append_upsert_compact_and_replace(spark, table):
    assert_rows(table.read(), [])
    table.append(words(spark, a=1, b=2))
    snapshot_df = table.read()
    table.upsert(words(spark, c=2, d=3))
    table.upsert(words(spark, e=3))
    assert_rows(table.read(), [(1, "a"), (2, "c"), (3, "e")])
    assert_rows(table.missing(words(spark, x=3, y=4)), [(4, "y")])
    assert_rows(table.matching(words(spark, x=3, y=4).select("id")), [(3, "e")])

    table.compact()
    assert len(table.commits.live()) == 1
    assert_rows(table.read(), [(1, "a"), (2, "c"), (3, "e")])
    table.replace(words(spark, z=9))
    assert_rows(table.read(), [(9, "z")])
    assert_rows(snapshot_df, [(1, "a"), (2, "b")])


def test_late_key_does_not_widen_pushed_down_range_filter(spark, table, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")
    table.append(words(spark, a=1, b=5))
    keys_df = create_local_dataframe(
        spark, [(1,), *((row_id,) for row_id in range(1000, 1100))], "id int"
    )
    plan = table.matching(keys_df)._jdf.queryExecution().executedPlan().toString()
    assert (
        "And(GreaterThanOrEqual(id,1015),LessThanOrEqual(id,1099))" in plan
        and "EqualTo(id,1)" in plan
    )
    assert table.matching(words(spark).select("id")).isEmpty()


def test_compaction_limits_file_count_growth(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "GRACE_SECONDS", 0)
    Table(spark, table.root, SCHEMA, key=["id"]).upsert(words(spark, earlier=-1))
    expected, file_counts = {-1: "earlier"}, []
    for batch in range(50):
        updates = {batch: f"new{batch}", batch // 3: f"late{batch}"}
        table.upsert(create_local_dataframe(spark, updates.items(), SCHEMA).coalesce(1))
        table.merge_recent()
        expected |= updates
        file_counts.append(
            sum(
                len(hadoop.glob(spark, f"{commit.folder}/*.parquet"))
                for commit in table.commits.live()
            )
        )
    assert_rows(table.read(), expected.items())
    assert max(file_counts[40:]) <= max(file_counts[:10]) + 3
    # A writer expires only its own commits.
    assert table.commits.superseded() == [table.commits.finished()[0].folder]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(words(spark, a=1), tag="first")
    with pytest.raises(Exception, match="lost"):
        failing_df = (
            words(spark, b=2)
            .repartition(2)
            .withColumn("word", raise_error("lost").cast("string"))
        )
        table.replace(failing_df, tag="second")
    with pytest.raises(KeyboardInterrupt), table.commits.writing(
        "append", "second"
    ) as folder:
        table.write_into(folder, words(spark, b=2))
        raise KeyboardInterrupt
    assert_rows(table.read(), [(1, "a")])
    assert table.commits.has("first") and not table.commits.has("second")

    table.append(words(spark, b=2), tag="second")
    assert_rows(table.read(), [(1, "a"), (2, "b")])


def test_adopted_table_files_are_unchanged_by_upsert(spark, table, tmp_path):
    words(spark, a=1, b=2).write.parquet(str(tmp_path / "old"))
    original_files = sorted((tmp_path / "old").iterdir())
    table.adopt(str(tmp_path / "old"))
    table.upsert(words(spark, c=2))
    assert_rows(table.read(), [(1, "a"), (2, "c")])
    assert sorted((tmp_path / "old").iterdir()) == original_files


def test_string_partition_values_round_trip(spark, tmp_path):
    rows = [(1, "007"), (2, "a b%+é"), (3, "1.50")]
    assert_rows(
        overwrite_table(
            create_local_dataframe(spark, rows, SCHEMA), str(tmp_path), ["word"]
        ),
        rows,
    )
    assert_rows(overwrite_table(words(spark), str(tmp_path), ["word"]), [])


def test_rejects_invalid_tag_and_upsert_without_key(spark, table, tmp_path):
    with pytest.raises(ValueError, match="tag"):
        table.append(words(spark), tag="../elsewhere")
    with pytest.raises(ValueError, match="key"):
        Table(spark, str(tmp_path), SCHEMA).upsert(words(spark))
