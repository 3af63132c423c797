"""Fuzzy join on names within edit distance 2, using blocking to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.operators.reshape import union_all
from chalkline.runtime import SHUFFLE_PARTITIONS_CONF, materialize

MAX_EDITS = 2
# Length limit for joining on deletion variants, whose count grows quadratically with name length.
_MAX_SHORT_NAME_LENGTH = 48
# A segment shared by more names than this is not selective enough to use as a blocking key.
_MAX_BLOCK_SIZE = 16


def find_similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all name pairs with edit ``distance`` <= 2 from two single-column tables of distinct names.

    Matching names become equal after deleting up to two characters from each, so short names are
    joined on their deletion variants, which unrelated names rarely share. Long names are split into
    three segments instead: two edits leave at least one segment intact, shifted by at most two
    positions. A segment shared by many names is removed from them, and blocking is repeated on the
    remainders. Blocking never misses a match, and the edit distance is computed on the full names.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    pairs = generate_candidate_pairs(left, right).withColumn(
        "distance", F.levenshtein(left_col, right_col, MAX_EDITS)
    )
    return pairs.filter(F.col("distance") >= 0).distinct()


def generate_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """The pairs that :func:`similar_names` compares, some of them more than once."""
    (left_col,), (right_col,) = left.columns, right.columns
    length = F.length("_rest")
    initial_hash = F.lit(0).cast("bigint")
    left_dfs = [left.withColumns({"_rest": F.col(left_col), "_shared": initial_hash})]
    right_dfs = [
        right.withColumns({"_rest": F.col(right_col), "_shared": initial_hash})
    ]
    long_pair_dfs = []
    while True:
        left_keys = _generate_segment_keys(
            left_dfs[-1].filter(length > _MAX_SHORT_NAME_LENGTH), 0
        )
        right_keys = _generate_segment_keys(
            right_dfs[-1].filter(length > _MAX_SHORT_NAME_LENGTH - MAX_EDITS), MAX_EDITS
        )
        hot_keys = materialize(
            left_keys.groupBy("_key").count().filter(F.col("count") > _MAX_BLOCK_SIZE)
        )
        long_pair_dfs.append(
            left_keys.join(hot_keys, "_key", "left_anti")
            .join(right_keys, "_key")
            .select(left_col, right_col)
        )
        if hot_keys.isEmpty():
            break
        for side_dfs, segments in (left_dfs, left_keys), (right_dfs, right_keys):
            remainders = segments.join(hot_keys, "_key", "left_semi").select(
                *segments.columns
            )
            side_dfs.append(
                materialize(remainders.withColumnRenamed("_key", "_shared"))
            )
    short_pairs = _generate_deletion_keys(
        union_all(*left_dfs).filter(length <= _MAX_SHORT_NAME_LENGTH)
    ).join(
        _generate_deletion_keys(
            union_all(*right_dfs).filter(length <= _MAX_SHORT_NAME_LENGTH + MAX_EDITS)
        ),
        "_key",
    )
    return union_all(short_pairs.select(left_col, right_col), *long_pair_dfs)


def _generate_deletion_keys(names: DataFrame) -> DataFrame:
    """Generate a blocking key for each variant of a name with up to two deletions, left to right."""
    remainder, position = F.col("_rest"), F.col("_at")
    # An explicit partition count stops Spark from coalescing partitions just before the explode.
    num_partitions = int(names.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
    variants = names.repartition(num_partitions).withColumn("_at", F.lit(1))
    for _ in range(MAX_EDITS):
        # The last position is past the end of the string, so it deletes nothing.
        variants = variants.withColumn(
            "_at", F.explode(F.sequence(position, F.length(remainder) + 1))
        )
        variants = variants.withColumn(
            "_rest", F.overlay(remainder, F.lit(""), position, 1)
        )
    return variants.select(
        names.columns[0], F.xxhash64("_shared", remainder).alias("_key")
    ).distinct()


def _generate_segment_keys(names: DataFrame, tolerance: int) -> DataFrame:
    """Generate a blocking key for each third of a name, varying length and shift by up to ``tolerance``."""
    n_segments = MAX_EDITS + 1
    offsets = F.sequence(F.lit(-tolerance), F.lit(tolerance))
    segments = (
        names.withColumn("_longer", F.explode(offsets))
        .withColumn("_shift", F.explode(offsets))
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(n_segments - 1))))
    )
    segment_length = ((F.length("_rest") + F.col("_longer")) / n_segments).cast("int")
    start = F.col("_part") * segment_length + F.col("_shift")
    key = F.xxhash64(
        "_shared", "_part", F.substring("_rest", start + 1, segment_length)
    ).alias("_key")
    remainder = F.overlay("_rest", F.lit(""), start + 1, segment_length).alias("_rest")
    return (
        segments.filter(start >= 0).select(names.columns[0], remainder, key).distinct()
    )
