"""Cluster utilities: the shared directory, reliable checkpoints and task sizing."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.errors import OutputError

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
BROADCAST_ROW_LIMIT = 500_000
BROADCAST_BYTE_LIMIT = 64 * 2**20
ROWS_PER_TASK = 5_000_000
# Number of rows with string keys that a task can sort or hash in a few hundred MB.
HELD_ROWS_PER_TASK = 1_000_000
# The equivalent for a few tens of MB, the per-core heap of a default-sized local session.
LIGHT_ROWS_PER_TASK = 100_000
_KEY_BUCKETS = 1024


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, used for checkpoints and default outputs.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session, whose executors share
    one disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise OutputError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="chalkline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores; return a large scan unchanged.

    Rows are hash-partitioned on the first column, which must be the row ID. Round-robin
    partitioning would make Spark sort them first.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = 2 * df.rdd.getNumPartitions() <= n_cores
    return df.repartition(n_cores, df.columns[0]) if needs_repartition else df


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows`` narrow rows, rounded up to a multiple of the cores."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil(n_rows / ROWS_PER_TASK / n_cores))


def get_in_memory_task_count(spark: SparkSession, n_rows: int) -> int:
    """Like :func:`get_task_count`, for tasks that sort or hash all their rows in memory.

    Adaptive query execution (AQE) sizes tasks by compressed bytes, a poor estimate of memory use,
    and never creates more tasks than the session's number of shuffle partitions.
    """
    return get_task_count(spark, n_rows * ROWS_PER_TASK // HELD_ROWS_PER_TASK)


def get_small_heap_task_count(spark: SparkSession, n_rows: int) -> int:
    """Like :func:`get_in_memory_task_count`, for concurrent tasks that share one small heap."""
    return get_task_count(spark, n_rows * ROWS_PER_TASK // LIGHT_ROWS_PER_TASK)


def detect_skewed_keys(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[int, Column | None]:
    """Return the row count and a predicate matching keys with more than roughly ``limit`` rows.

    The predicate is ``None`` if no key is skewed. Keys are counted in a fixed number of hash
    buckets, so memory use, shuffle size and collected data stay small at any scale. The predicate
    also matches infrequent keys that share a bucket with a skewed key.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    counts = dict(rows.groupBy(bucket).count().collect())
    n_rows = sum(counts.values())
    skewed_buckets = [
        bucket_id
        for bucket_id, n in counts.items()
        if n > n_rows / _KEY_BUCKETS + limit
    ]
    return n_rows, bucket.isin(skewed_buckets) if skewed_buckets else None


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``n_rows`` is within the broadcast limit."""
    return F.broadcast(rows) if n_rows <= BROADCAST_ROW_LIMIT else rows


def broadcast_or_force_shuffle(rows: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast if small; otherwise force a sort-merge join regardless of Spark's size estimate."""
    return F.broadcast(rows) if n_rows <= BROADCAST_ROW_LIMIT else rows.hint("merge")


def materialize_and_broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a join side that is usually small, and broadcast it if it is within the limits.

    AQE would also switch to a broadcast join, but only after shuffling the large side.
    """
    rows = materialize(rows)
    size = F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    n_rows, n_bytes = rows.agg(F.count("*"), size).first()
    return broadcast_if_small(rows, n_rows) if n_bytes <= BROADCAST_BYTE_LIMIT else rows


def add_columns_with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Catalyst inlines a projected expression into every filter it pushes down, but does not inline
    generator output. Filters on other columns are still pushed down to the scan. The added columns
    are computed even if they are unused.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that stragglers do not leave the cluster idle.

    All actions run to completion in the caller's job group before the first failure is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
