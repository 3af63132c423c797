"""Incrementally maintained token totals by source, language and tokenizer version.

Every change is recorded as signed journal entries that add or retract one document and its tokens.
Totals are additive, so each batch only applies its own entries and no text is tokenized twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.errors import DataQualityError
from chalkline.llm.tokens import Vocabulary, token_count
from chalkline.runtime import materialize, materialize_and_broadcast_if_small
from chalkline.sinks.table import Table

INSERT = "insert"
DELETE = "delete"
REVISE = "revise"
GROUP_COLUMNS = ["source", "lang", "tokenizer"]

_ENTRY_SCHEMA = {
    "doc_id": "bigint",
    "source": "string",
    "lang": "string",
    "tokenizer": "string",
    "n_docs": "bigint",
    "n_tokens": "bigint",
}
_TOTALS_PARTITION = "totals"


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id, source, lang, tokenizer, n_tokens`` per row. Null or empty text counts 0."""
    version = F.lit(vocabulary.version)
    n_tokens = token_count(vocabulary)
    return docs.select(
        "doc_id",
        "source",
        "lang",
        version.alias("tokenizer"),
        n_tokens.alias("n_tokens"),
    )


class TokenLedger:
    """A journal of entries and their totals, stored at ``path``.

    Both are partitions of one table, whose metadata tracks the committed batch ids. All three are
    updated in one atomic commit, so each batch is applied exactly once regardless of how often or
    at what point its job is restarted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, partition_by="part")

    def has_batch(self, batch_id: int) -> bool:
        return any(first <= batch_id <= last for first, last in self._booked())

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per non-empty group, including null group keys."""
        return self._rows(totals=True).drop("doc_id").filter(F.col("n_docs") != 0)

    def commit(self, batch_id: int, changes: DataFrame) -> bool:
        """Commit a batch idempotently, returning False if its id was already committed.

        ``changes`` has the columns of :func:`count_tokens` plus ``change``; others are ignored.

        - ``insert`` adds the row. Duplicate rows each count, as they would in a full recount.
        - ``delete`` retracts everything earlier batches recorded for the id and tokenizer, or for
          all tokenizers if ``tokenizer`` is null. Its other columns are ignored.
        - ``revise`` retracts the existing entries for the id and tokenizer and adds the row, which
          may move the document to another source or language.

        Nothing is retracted twice, or for an unknown or null id. A null count is treated as 0. Any
        other ``change`` value, including null, fails the whole batch. Empty batches are committed
        normally.
        """
        if self.has_batch(batch_id):
            return False
        with_counts = changes.withColumns(
            {"n_docs": F.lit(1), "n_tokens": F.zeroifnull("n_tokens")}
        )
        typed_cols = [F.col(name).cast(dtype) for name, dtype in _ENTRY_SCHEMA.items()]
        changes, change_type = materialize(
            with_counts.select(*typed_cols, "change")
        ), F.col("change")
        valid_change_type = F.when(
            change_type.isin(INSERT, DELETE, REVISE), change_type
        )
        change_types = {
            value for (value,) in changes.select(valid_change_type).distinct().collect()
        }
        if None in change_types:
            raise DataQualityError(f"a change must be {INSERT}, {DELETE} or {REVISE}")

        entries = changes.filter(change_type != DELETE).drop("change")
        if change_types - {INSERT}:
            retractions = self._taken_back(changes.filter(change_type != INSERT))
            entries = entries.unionByName(materialize(retractions))
        # Emptied groups keep a row of zeros so that the totals partition is always overwritten.
        totals = _sum_counts(
            self._rows(totals=True).unionByName(entries), GROUP_COLUMNS
        )
        partitions = entries.withColumn("part", F.lit(f"batch-{batch_id}")).unionByName(
            totals.withColumn("part", F.lit(_TOTALS_PARTITION)),
            allowMissingColumns=True,
        )
        self._table.replace_partitions(
            partitions, batches=_add_to_ranges(self._booked(), batch_id)
        )
        return True

    def compact(self) -> None:
        """Compact the journal to one net entry per document, preserving totals and batch ids."""
        if self._table.exists():
            journal = _net_entries(self._rows(totals=False)).withColumn(
                "part", F.lit("compacted")
            )
            totals = self._rows(totals=True).withColumn(
                "part", F.lit(_TOTALS_PARTITION)
            )
            self._table.replace(journal.unionByName(totals), batches=self._booked())

    def _booked(self) -> list[list[int]]:
        return self._table.note.get("batches", [])

    def _rows(self, totals: bool) -> DataFrame:
        if self._table.exists():
            return (
                self._table.read()
                .filter((F.col("part") == _TOTALS_PARTITION) == totals)
                .select(*_ENTRY_SCHEMA)
            )
        null_cols = [
            F.lit(None).cast(dtype).alias(name) for name, dtype in _ENTRY_SCHEMA.items()
        ]
        return self._table.spark.range(0).select(*null_cols)

    def _taken_back(self, changes: DataFrame) -> DataFrame:
        """Return retractions that negate the net journal entries of the changed documents."""
        deletes_all_versions = (F.col("change") == DELETE) & F.col("tokenizer").isNull()
        keys = changes.select("doc_id", "tokenizer", deletes_all_versions).toDF(
            "id", "version", "every"
        )
        version_matches = F.col("every") | F.col("tokenizer").eqNullSafe(
            F.col("version")
        )
        existing_entries = self._rows(totals=False).join(
            materialize_and_broadcast_if_small(keys.distinct()),
            (F.col("doc_id") == F.col("id")) & version_matches,
            "left_semi",
        )
        return _net_entries(existing_entries).withColumns(
            {c: -F.col(c) for c in ("n_docs", "n_tokens")}
        )


def _sum_counts(entries: DataFrame, keys: list[str]) -> DataFrame:
    return entries.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("n_docs", "n_tokens")]
    )


def _net_entries(entries: DataFrame) -> DataFrame:
    return _sum_counts(entries, ["doc_id", *GROUP_COLUMNS]).filter(F.col("n_docs") != 0)


def _add_to_ranges(ranges: list[list[int]], batch_id: int) -> list[list[int]]:
    """Add an id to a list of inclusive ranges. Consecutive ids merge into a single range."""
    merged: list[list[int]] = []
    for first, last in sorted([*ranges, [batch_id, batch_id]]):
        if merged and merged[-1][1] + 1 == first:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
