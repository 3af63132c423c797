"""Change detection for table merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def detect_changes(
    target: DataFrame, source: DataFrame, keys: Sequence[str], updated: str = "updated"
) -> DataFrame:
    """Return the new or changed ``source`` rows, with their ``action`` and ``old`` values.

    ``action`` is ``inserted`` for a key missing from ``target``, and the value of ``updated``
    otherwise. The comparison is null-safe. Merging only these rows avoids rewriting partitions
    for which a feed only resends unchanged data.
    """
    values = F.struct(*[name for name in source.columns if name not in keys])
    joined = source.join(target.select(*keys, values.alias("old")), list(keys), "left")
    action = F.when(F.col("old").isNull(), "inserted").otherwise(updated)
    return joined.filter(~values.eqNullSafe(F.col("old"))).select(
        *source.columns, "old", action.alias("action")
    )
