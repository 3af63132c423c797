"""Result tables with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.operators.aggregates import latest_rows
from chalkline.sinks.table import Table

BATCH_ID_COLUMN = "batch_id"

CombineFn = Callable[[DataFrame], DataFrame]


class ResultTable:
    """A merge-on-read table: each micro-batch appends only its own rows, regardless of table size.

    ``combine`` merges the rows of all batches on read, and the table is compacted to that result
    every ``compact_every`` batches. Without ``combine``, rows accumulate and every
    ``compact_every`` directories of the same size tier are merged into one, which keeps the
    directory count logarithmic. The batch ID is committed together with the rows, so writes are
    idempotent when Spark retries a batch after a failure.
    """

    def __init__(
        self, table: Table, combine: CombineFn | None = None, compact_every: int = 20
    ):
        self._table = table
        self._combine = combine
        self._compact_every = compact_every

    def add(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id <= self._table.note.get("last_batch", -1):
            # Already committed, but the batch must still run so a stateful query saves its state.
            rows.write.format("noop").mode("append").save()
            return
        batch_id_col = F.lit(batch_id).cast("bigint")
        self._table.append(
            rows.withColumn(BATCH_ID_COLUMN, batch_id_col), last_batch=batch_id
        )
        if self._combine is None:
            tier_interval = self._compact_every
            while (batch_id + 1) % tier_interval == 0:
                self._table.merge_newest(self._compact_every)
                tier_interval *= max(self._compact_every, 2)
        elif (batch_id + 1) % self._compact_every == 0:
            self._table.replace(
                self.read().withColumn(BATCH_ID_COLUMN, batch_id_col),
                last_batch=batch_id,
            )

    def read(self) -> DataFrame:
        df = self._table.read()
        return (df if self._combine is None else self._combine(df)).drop(
            BATCH_ID_COLUMN
        )


def upsert_by(
    keys: Sequence[str], order_by: Sequence[str] = (BATCH_ID_COLUMN,)
) -> CombineFn:
    """Return a function that keeps the latest row per key by ``order_by`` (default: batch ID)."""
    return lambda df: latest_rows(df, keys, order_by)
