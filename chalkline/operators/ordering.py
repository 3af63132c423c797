"""Global row numbers and running totals without a single-partition window.

Rows are split into ordered blocks that are processed independently. A small offset table, with one
or two rows per block, carries the totals across block boundaries.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkline.functions.numbers import integer_divide
from chalkline.functions.randomness import random_fraction
from chalkline.operators.joins import look_up
from chalkline.runtime import (
    BROADCAST_ROW_LIMIT,
    SHUFFLE_PARTITIONS_CONF,
    broadcast_or_force_shuffle,
    get_small_heap_task_count,
    materialize,
    get_task_count,
)

# `monotonically_increasing_id` stores the row number in this many low bits, the partition ID above.
_ROW_BITS = 33
# Random blocks are evenly sized, so assigning many to each task keeps the tasks balanced.
_RANDOM_BLOCKS_PER_TASK = 256
# A window buffers this many rows in a plain list. Larger windows compete with their sort for memory.
_WINDOW_ROWS = 4096


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort by ``order_by``. Columns given by name sort ascending, with nulls last."""
    return df.orderBy(
        *[F.asc_nulls_last(c) if isinstance(c, str) else c for c in order_by]
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add consecutive zero-based row numbers in :func:`sort_rows` order.

    The sort is the only shuffle. It is checkpointed so that counting and numbering see the same
    blocks, even if executors are lost in between.
    """
    row_id = F.col("_slot")
    blocks = materialize(
        sort_rows(df, order_by).withColumn("_slot", F.monotonically_increasing_id())
    ).withColumn("_block", F.shiftright(row_id, _ROW_BITS))
    position = F.col("_start") + row_id.bitwiseAND(2**_ROW_BITS - 1)
    numbered = blocks.join(F.broadcast(_compute_block_offsets(blocks)), "_block")
    return numbered.select(*df.columns, position.alias(output_col))


def shuffle_rows(
    df: DataFrame,
    key: Sequence[str],
    seed: int,
    output_col: str = "position",
    limit: int | None = None,
) -> DataFrame:
    """Number the rows from 0 in a uniformly random order determined by ``seed`` and the unique key.

    If ``limit`` is set, return only the first ``limit`` rows, a uniform sample without replacement.
    Blocks past the limit are counted but not shuffled or sorted. ``df`` is read twice.
    """
    n_tasks = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
    n_blocks = min(n_tasks * _RANDOM_BLOCKS_PER_TASK, BROADCAST_ROW_LIMIT)
    blocks = df.withColumn("_lot", random_fraction(seed, *key))
    blocks = blocks.withColumn("_block", F.floor(F.col("_lot") * n_blocks))
    offsets = _compute_block_offsets(blocks)
    if limit is not None:
        offsets = offsets.filter(F.col("_start") < limit)
    index_in_block = (
        F.row_number().over(Window.partitionBy("_block").orderBy("_lot", *key)) - 1
    )
    numbered = blocks.join(F.broadcast(offsets), "_block").select(
        *df.columns, (F.col("_start") + index_in_block).alias(output_col)
    )
    return numbered if limit is None else numbered.filter(F.col(output_col) < limit)


def partition_by_position(df: DataFrame, position_col: str, n_rows: int) -> DataFrame:
    """Range-partition and sort rows by position (0 to ``n_rows - 1``) for an ordered write."""
    n_tasks = get_task_count(df.sparkSession, n_rows)
    partition_id = integer_divide(F.col(position_col), n_rows // n_tasks + 1).cast(
        "int"
    )
    return df.repartitionById(n_tasks, partition_id).sortWithinPartitions(position_col)


def add_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``amount_col`` per group, and its ``total``.

    ``order_by`` must be unique within a group. Blocks are short ranges of rows sorted by the group
    and order columns, so a large group is spread over many tasks and many small windows. Only a
    block's first and last groups can cross its boundaries, so it needs at most two offset rows.
    """
    sorted_df = materialize(
        df.orderBy(*group_by, *order_by).withColumn(
            "_slot", F.monotonically_increasing_id()
        )
    )
    n_rows = sorted_df.count()
    n_partitions = max(sorted_df.rdd.getNumPartitions(), 1)
    n_tasks = max(n_partitions, get_small_heap_task_count(df.sparkSession, n_rows))
    row_id = F.col("_slot")
    local_block_index = integer_divide(
        row_id.bitwiseAND(2**_ROW_BITS - 1), _WINDOW_ROWS
    )
    blocks = sorted_df.withColumns(
        {
            "_group": F.struct(F.lit(0), *group_by),
            "_block": integer_divide(row_id, _WINDOW_ROWS),
            "_task": (
                (local_block_index * n_partitions + F.shiftright(row_id, _ROW_BITS))
                % n_tasks
            ).cast("int"),
        }
    )

    block_sum = F.col("_own")
    group_window = Window.partitionBy("_group")
    offsets = (
        blocks.groupBy("_group", "_block")
        .agg(F.sum(amount_col).alias("_own"))
        .select(
            "_group",
            "_block",
            (F.sum(block_sum).over(group_window.orderBy("_block")) - block_sum).alias(
                "_earlier"
            ),
            (F.sum(block_sum).over(group_window) - block_sum).alias("_elsewhere"),
            F.count("*").over(group_window).alias("_n_blocks"),
        )
        .filter(F.col("_n_blocks") > 1)
    )
    offsets = broadcast_or_force_shuffle(
        offsets, 2 * (n_rows // _WINDOW_ROWS + n_partitions)
    )

    block_window = Window.partitionBy("_block", "_task", "_group")
    running_window = block_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Assign blocks round-robin; the window's default hash partitioning would spread them unevenly.
    repartitioned = blocks.repartitionById(n_tasks, "_task")
    return repartitioned.join(offsets, ["_group", "_block"], "left").select(
        *df.columns,
        (
            F.zeroifnull("_earlier")
            + F.sum(amount_col).over(running_window)
            - F.col(amount_col)
        ).alias("before"),
        (F.zeroifnull("_elsewhere") + F.sum(amount_col).over(block_window)).alias(
            "total"
        ),
    )


def rank_within_group(
    df: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by value from 1; ties share a rank. Keys and values must be non-null."""
    keys = [*group_by, value_col]
    value_counts = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    ranks = add_running_total(value_counts, group_by, [value_col], "_n")
    ranks = ranks.select(*keys, (F.col("before") + 1).alias(output_col))
    return look_up(df, ranks, *keys, hot_keys=True)


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """Return each block's starting position, as one row per block regardless of table size."""
    block_sizes = blocks.groupBy("_block").count().toArrow().sort_by("_block")
    offsets = list(itertools.accumulate(block_sizes["count"].to_pylist(), initial=0))[
        :-1
    ]
    table = pa.table(
        {"_block": block_sizes["_block"], "_start": pa.array(offsets, pa.int64())}
    )
    return blocks.sparkSession.createDataFrame(table)
