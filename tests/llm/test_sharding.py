"""Test shard size distribution, stability under resharding, and slot assignment."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chalkline.llm import sharding
from chalkline.llm.queries import shard_assignments
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.rows import assert_same_rows, group_rows, records, tuples

WEIGHTS = {0: 1.0, 1: 1.0, 5: 2.0, 9: 4.0}
N = 40_000


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = dict(
        tuples(
            spark.range(N).groupBy(sharding.shard_for_key(F.col("id"), WEIGHTS)).count()
        )
    )
    assert sizes == {
        shard: pytest.approx(N * weight / 8, rel=0.05)
        for shard, weight in WEIGHTS.items()
    }


@pytest.mark.parametrize(
    "after, column, shard, share",
    [
        (WEIGHTS | {3: 2.0}, "to_shard", 3, 2 / 10),
        (WEIGHTS | {0: 3.0}, "to_shard", 0, 3 / 10 - 1 / 8),
        ({0: 1.0, 1: 1.0, 9: 4.0}, "from_shard", 5, 2 / 8),
    ],
)
def test_resharding_minimizes_moved_records(spark, after, column, shard, share):
    moved_df = sharding.find_moved_records(spark.range(N), "id", WEIGHTS, after)
    assert tuples(moved_df.groupBy(column).count()) == [
        (shard, pytest.approx(N * share, rel=0.05))
    ]


def test_slots_are_independent_of_partitioning_and_hot_key_causes_no_skew(
    spark, configure, many_blocks
):
    skewed_df = spark.range(9_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )

    def assign(df):
        return sharding.assign_shards(df, "key", WEIGHTS, ["id"])

    baseline_rows = tuples(assign(skewed_df))
    configure("spark.sql.shuffle.partitions", "13")
    repartitioned_rows = tuples(
        assign(skewed_df.repartition(5)).select("*", F.spark_partition_id())
    )
    assert_same_rows(baseline_rows, [row[:-1] for row in repartitioned_rows])
    assert max(Counter(row[-1] for row in repartitioned_rows).values()) < 1_500


def test_edge_case_documents_get_contiguous_slots(spark, tmp_path):
    rows = [(i, generate_text(i, 5)) for i in range(2_000)] + EDGE_CASE_ROWS
    docs = add_conflicting_columns(
        documents(spark, rows), "shard", "SLOT", "_block", "count"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assignments = records(shard_assignments(spark, str(tmp_path)))
    contents = [(row[0], (row[1] or "").encode()) for row in rows]
    assert Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in assignments
    ) == Counter(
        (doc_id, len(content) + 16, zlib.crc32(content)) for doc_id, content in contents
    )
    assert sorted(group_rows(assignments, "shard")) == list(range(40))
    for shard, shard_rows in group_rows(assignments, "shard").items():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert {row["grown_shard"] for row in shard_rows} <= {shard, 40}
    assert len(group_rows(assignments, "doc_id", "shard")) == len(
        group_rows(assignments, "doc_id")
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path, many_blocks):
    sharded_df = sharding.assign_shards(spark.range(500), "id", WEIGHTS)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, shard_rows in group_rows(sharded_df.orderBy("slot"), "shard").items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        ids = [i for file in files for i in pq.read_table(file)["id"].to_pylist()]
        assert ids == [row["id"] for row in shard_rows]


def test_empty_input_returns_no_rows_and_invalid_weights_raise(spark):
    assert (
        sharding.assign_shards(documents(spark, []), "doc_id", WEIGHTS).collect() == []
    )
    for weights in ({}, {0: 0.0}, {0: float("nan")}):
        with pytest.raises(ValueError):
            sharding.shard_for_key(F.col("doc_id"), weights)
