"""Equi-joins that preserve the left table's column order. Null keys never match.

None of these joins forces a broadcast, since both sides may grow with the data. Spark picks the
strategy from runtime statistics, and adaptive query execution (AQE) splits skewed partitions. AQE
cannot do so when the other side was just aggregated by the join key; in that case, pass
``hot_keys`` if the left table may be skewed. This costs an extra shuffle and prevents filter
pushdown to the aggregated side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.errors import SchemaError
from chalkline.functions.text import named
from chalkline.operators.columns import require_columns
from chalkline.operators.reshape import pivot_with_counts


def enrich(
    rows: DataFrame, other: DataFrame, *keys: str, hot_keys: bool = False
) -> DataFrame:
    """Left join ``other``. Rows with a null or unmatched key get nulls in the added columns."""
    return _join(rows, other, keys, "left", hot_keys)


def look_up(
    rows: DataFrame, other: DataFrame, *keys: str, hot_keys: bool = False
) -> DataFrame:
    """Inner join ``other``, returning one row per match. Unmatched rows are dropped."""
    return _join(rows, other, keys, "inner", hot_keys)


def salted_lookup(
    rows: DataFrame, other: DataFrame, *keys: str, n_salts: int = 32
) -> DataFrame:
    """Run a salted :func:`look_up`, replicating ``other`` to spread each key over several tasks.

    Intended for stateful streaming queries, where Spark does not handle skew automatically.
    ``rows`` must come directly from a scan so that salts are deterministic across task retries.
    """
    salted = rows.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return look_up(salted, replicated, *keys, "_salt").drop("_salt")


def keep_matching(
    rows: DataFrame, other: DataFrame, *keys: str, hot_keys: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other`` (left semi join)."""
    return _join(rows, other.select(*keys).distinct(), keys, "left_semi", hot_keys)


def drop_matching(
    rows: DataFrame, other: DataFrame, *keys: str, hot_keys: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in ``other`` (left anti join)."""
    return _join(rows, other.select(*keys).distinct(), keys, "left_anti", hot_keys)


def explode_bundle_members(bundles: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """Explode each bundle into one row per ``role``, with the corresponding ``series_id``.

    ``roles`` maps each role to the column of ``bundles`` that holds its series ID.
    """
    members = [
        F.struct(F.lit(role).alias("role"), F.col(column).alias("series_id"))
        for role, column in roles.items()
    ]
    return bundles.select("*", F.inline(F.array(*members)))


def align_series(
    bundles: DataFrame, observations: DataFrame, roles: Mapping[str, str]
) -> DataFrame:
    """Return one row per bundle and date common to all its series, with a value column per role.

    ``observations`` has one row per ``series_id`` and ``date``; a null ``value`` counts as present.
    It is scanned once, regardless of the number of roles and bundles.
    """
    joined = look_up(explode_bundle_members(bundles, roles), observations, "series_id")
    keys = [*bundles.columns, "date"]
    pivoted = pivot_with_counts(joined, keys, "role", list(roles), "value")
    for role in roles:
        pivoted = pivoted.filter(F.col(f"n_{role}") > 0)
    return pivoted.select(*keys, *roles)


def _join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str, hot_keys: bool
) -> DataFrame:
    left_cols = require_columns(rows, keys, "the left table").columns
    right_cols = [
        c
        for c in require_columns(other, keys, "the right table").columns
        if c not in keys
    ]
    ambiguous_cols = [name for name in right_cols if name in left_cols]
    if ambiguous_cols:
        raise SchemaError(
            f"both tables have the columns {ambiguous_cols}; prefix one side first"
        )
    if hot_keys:
        # AQE splits skewed partitions only if both sides come directly from a shuffle. Wrapping the
        # key in a no-op expression forces a shuffle even if this side is already grouped by it.
        other = other.withColumns(
            {key: F.greatest(named(key), named(key)) for key in keys}
        )
    return rows.join(other, list(keys), how).select(*map(named, left_cols + right_cols))
