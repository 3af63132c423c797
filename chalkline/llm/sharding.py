"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998).

Each (shard, key) pair is hashed to an exponentially distributed score whose rate is the shard's
weight, and the record goes to the shard with the lowest score (Schindelhauer and Schomaker, 2005).
Scores are independent across shards, so adding a shard or increasing its weight only moves records
to that shard, and removing a shard only moves the records it held.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.randomness import DEFAULT_SEED, random_fraction
from chalkline.functions.text import named
from chalkline.llm.corpus import passthrough_columns, with_struct_fields
from chalkline.llm.numbering import count_rows_by_group, add_shuffled_row_number

Weights = Mapping[int, float]


def equal_shard_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def shard_for_key(key: Column, weights: Weights, seed: int = DEFAULT_SEED) -> Column:
    """Return the shard for ``key``. Null is a valid key, and ties go to the lower shard id."""
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        score = -F.log(random_fraction(seed, shard, key)) / weight
        return F.struct(score.alias("wait"), shard.alias("shard"))

    shard_ids = F.lit(list(weights)).cast("array<int>")
    shard_weights = F.lit([float(weight) for weight in weights.values()])
    return F.array_min(F.zip_with(shard_ids, shard_weights, score_shard))["shard"]


def assign_shards(
    df: DataFrame, key: str, weights: Weights, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a gapless 0-based row number within the shard in shuffled order.

    Rows with the same key, including null, go to the same shard. ``tie_breakers`` are additional
    columns that order such rows and distribute them across tasks; exact duplicates get consecutive
    slots. Records that stay in a shard keep their relative order after resharding. Empty input
    returns empty output.
    """
    df = df.select(*passthrough_columns(df, ["slot"]))
    df = with_struct_fields(
        df, F.struct(shard_for_key(named(key), weights).alias("shard"))
    )
    return add_shuffled_row_number(
        df, "shard", count_rows_by_group(df, "shard"), [key, *tie_breakers], "slot"
    )


def find_moved_records(
    df: DataFrame, key: str, old_weights: Weights, new_weights: Weights
) -> DataFrame:
    """Return only the rows that resharding moves, with ``from_shard`` and ``to_shard``."""
    old_shard = shard_for_key(named(key), old_weights)
    new_shard = shard_for_key(named(key), new_weights)
    assignments = with_struct_fields(
        df, F.struct(old_shard.alias("from_shard"), new_shard.alias("to_shard"))
    )
    return assignments.filter(F.col("from_shard") != F.col("to_shard"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with a sorted slot range per file."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
