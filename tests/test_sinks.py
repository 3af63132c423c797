"""Tests for output tables and file exports, including write failures."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from chalkline.errors import OutputError, SchemaError
from tests.support.files import local
from tests.support.rows import assert_same_rows, create_df

EDGE_CASE_STRINGS = [
    "a\r\nb",
    "\r",
    " x ",
    "",
    None,
    '"',
    "\\",
    'a\\"b',
    "#x",
    "\ufeffa",
    "a\0\x07",
    "<&>_x0041_",
]
DAILY_SCHEMA = "day string, key int, value int"


def list_file_names(directory):
    return sorted(path.name for path in local(directory).iterdir())


class TestTable:
    def test_upsert_rewrites_only_affected_partitions(self, spark, out):
        initial_rows = [("a/b *", 1, 1), ("a/b *", 2, 2), ("kept", 1, 3), (None, 1, 4)]
        table = out.table("t", "day").replace(
            create_df(spark, DAILY_SCHEMA, initial_rows)
        )
        before_df = table.read()
        table.upsert(
            create_df(spark, DAILY_SCHEMA, [("a/b *", 2, None), ("007", 1, 9)]),
            ["day", "key"],
        )

        after_df = out.table("t", "day").read()
        assert_same_rows(
            after_df,
            [initial_rows[0], ("a/b *", 2, None), ("007", 1, 9), *initial_rows[2:]],
        )
        assert_same_rows(before_df, initial_rows)
        assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 2

    def test_failed_write_preserves_existing_data(self, spark, out):
        table = out.table("t").replace(spark.range(3))
        failing_df = spark.range(100).select(
            F.when(F.col("id") < 99, 0).otherwise(F.raise_error("lost"))
        )
        with pytest.raises(SparkRuntimeException, match="lost"):
            table.replace(failing_df.toDF("id"))
        assert_same_rows(out.table("t").read(), [(0,), (1,), (2,)])
        assert len(table.unused_folders()) == 1

    def test_concurrent_write_conflict_raises(self, spark, out):
        first_writer = out.table("t")
        stale_writer = out.table("t")
        first_writer.append(spark.range(1))
        with pytest.raises(OutputError, match="another run"):
            stale_writer.append(spark.range(5))
        assert out.table("t").read().count() == 1

    def test_empty_table_preserves_schema(self, spark, out):
        table = out.table("t", "day").replace(create_df(spark, DAILY_SCHEMA, []))
        assert (table.read().columns, table.read().count()) == (
            ["day", "key", "value"],
            0,
        )
        with pytest.raises(SchemaError, match="has the columns"):
            table.append(create_df(spark, "day string", []))


def make_sample_df(spark, *keys):
    return create_df(spark, "sample_id int, key int", enumerate(keys))
