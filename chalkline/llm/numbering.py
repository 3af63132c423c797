"""Gapless row numbering within a small number of possibly skewed groups."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkline.functions.randomness import DEFAULT_SEED, random_fraction
from chalkline.functions.text import named
from chalkline.llm.corpus import unique_column_name
from chalkline.runtime import BROADCAST_ROW_LIMIT, SHUFFLE_PARTITIONS_CONF

_BLOCKS_PER_TASK = 32


def count_rows_by_group(df: DataFrame, group_col: str) -> dict[int, int]:
    """Collect row counts per value of an integer column. The caller must bound its cardinality."""
    return dict(df.groupBy(group_col).count().collect())


def add_shuffled_row_number(
    df: DataFrame,
    group_col: str,
    group_sizes: Mapping[int, int],
    key_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 0, in a pseudorandom order determined by ``key_cols``.

    Each group is split into hash ranges in proportion to its size, and each range is numbered by
    one task after a single shuffle. Only one row per group and per range is broadcast. Rows with
    equal keys get consecutive numbers. ``df`` is read twice, the first time only for its keys.
    """
    spark = df.sparkSession
    target_blocks = min(
        int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)) * _BLOCKS_PER_TASK,
        BROADCAST_ROW_LIMIT,
    )
    rows_per_block = max(sum(group_sizes.values()) / target_blocks, 1)
    n_blocks_col, rand_col, block_col, offset_col = (
        unique_column_name(df, n) for n in ("_n", "_lot", "_block", "_start")
    )
    block_counts = [
        list(group_sizes),
        [math.ceil(size / rows_per_block) for size in group_sizes.values()],
    ]
    block_counts = pa.table(
        [pa.array(column, pa.int64()) for column in block_counts],
        [group_col, n_blocks_col],
    )
    bucketed = (
        df.join(F.broadcast(spark.createDataFrame(block_counts)), group_col)
        .withColumn(rand_col, random_fraction(DEFAULT_SEED, *map(named, key_cols)))
        .withColumn(block_col, F.floor(F.col(rand_col) * F.col(n_blocks_col)))
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(block_col)
    ) - F.col("count")
    block_offsets = (
        bucketed.groupBy(group_col, block_col)
        .count()
        .select(group_col, block_col, preceding_rows.alias(offset_col))
    )
    row_in_block = F.row_number().over(
        Window.partitionBy(group_col, block_col).orderBy(
            rand_col, *map(named, key_cols)
        )
    )
    return bucketed.join(F.broadcast(block_offsets), [group_col, block_col]).select(
        *map(named, df.columns),
        (F.col(offset_col) + row_in_block - 1).alias(output_col),
    )
