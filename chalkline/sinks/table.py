"""A versioned Parquet table with atomic commits.

Overwriting a Parquet directory deletes it first, so a job that fails midway loses data, and a merge
cannot read from the table it writes to. Instead, each write goes to a new directory, and a small
commit file then lists the directories that make up the table::

    <path>/data/write=<id>/[<column>=<value>/]part-*.parquet
    <path>/commits/00000001.json
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkline.errors import SchemaError
from chalkline.functions.text import named
from chalkline.storage import Location

# (write directory, partition subdirectory); the latter is empty for an unpartitioned table.
_Folder = tuple[str, str]


class Table:
    """A versioned table, optionally partitioned by one low-cardinality column, such as a date.

    Uses optimistic concurrency control: an instance is pinned to the version it last loaded or
    wrote. If another writer has committed since, its next write fails rather than overwriting that
    commit.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.partition_by = partition_by
        self._data = Location(spark, f"{path}/data")
        self._commits = Location(spark, f"{path}/commits")
        commit_files = self._commits.names()
        self._current = (
            json.loads((self._commits / commit_files[-1]).read_text())
            if commit_files
            else {"version": 0, "folders": [], "note": {}}
        )

    def exists(self) -> bool:
        return self._current["version"] > 0

    @property
    def note(self) -> dict:
        """Custom metadata that writers committed along with the data."""
        return self._current["note"]

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the result."""
        if not self.exists():
            raise SchemaError(f"no table has been committed in {self._commits.uri}")
        return self._read(self._current["folders"])

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in ``rows``."""
        return self.read().filter(self.in_partitions_of(rows))

    def in_partitions_of(self, rows: DataFrame) -> Column:
        """Return a null-safe predicate matching the partitions whose values appear in ``rows``."""
        if self.partition_by is None:
            return F.lit(True)
        partition_col = F.col(self.partition_by)
        values = [value for (value,) in rows.select(partition_col).distinct().collect()]
        in_values = partition_col.isin([value for value in values if value is not None])
        return (
            partition_col.isNull() | in_values
            if None in values
            else partition_col.isNotNull() & in_values
        )

    def replace(self, rows: DataFrame, **note) -> Table:
        """Overwrite the entire table with ``rows``."""
        return self._commit(rows.schema, self._write(rows), note)

    def replace_arranged(self, rows: DataFrame, **note) -> Table:
        """Like :meth:`replace`, but without a shuffle.

        Use when ``rows`` is already evenly range-partitioned on the partition column.
        """
        return self._commit(rows.schema, self._write(rows, arranged=True), note)

    def append(self, rows: DataFrame, **note) -> Table:
        """Append ``rows`` to the table."""
        rows = self._conformed(rows)
        folders = self._current["folders"] + self._write(rows)
        return self._commit(rows.schema, folders, self.note | note)

    def replace_partitions(self, rows: DataFrame, **note) -> Table:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        rows = self._conformed(rows)
        new_folders = self._write(rows)
        replaced = {part for _, part in new_folders}
        retained = [
            (write_dir, part)
            for write_dir, part in self._current["folders"]
            if part not in replaced
        ]
        return self._commit(rows.schema, retained + new_folders, self.note | note)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> Table:
        """Insert ``updates_df``, replacing existing rows with the same non-null keys.

        Only affected partitions are read and rewritten, so the partition column must be one of the
        keys. ``updates_df`` is evaluated more than once; materialize it if it is expensive.
        """
        if self.partition_by not in (None, *keys):
            raise ValueError(
                f"the keys must include the partition column {self.partition_by}"
            )
        if not self.exists():
            return self.replace(updates_df)
        unchanged_df = self.read_partitions_of(updates_df).join(
            updates_df, list(keys), "left_anti"
        )
        return self.replace_partitions(unchanged_df.unionByName(updates_df))

    def merge_newest(self, n_folders: int) -> Table:
        """Compact the latest ``n_folders`` directories into one write without changing the data."""
        folders = self._current["folders"]
        rows = self._read(folders[-n_folders:])
        return self._commit(
            rows.schema, folders[:-n_folders] + self._write(rows), self.note
        )

    def unused_folders(self) -> list[str]:
        """List directories of superseded or uncommitted writes, for a retention policy to clear."""
        referenced_dirs = {write_dir for write_dir, _ in self._current["folders"]}
        return [
            f"{self._data.uri}/{name}"
            for name in self._data.names()
            if name not in referenced_dirs
        ]

    def _read(self, folders: list[_Folder]) -> DataFrame:
        schema = StructType.fromJson(self._current["schema"])
        paths = [f"{self._data.uri}/{write_dir}/{part}" for write_dir, part in folders]
        reader = self.spark.read.schema(schema)
        if self._current["partition_by"] is not None:
            reader = reader.option("basePath", self._data.uri)
        return reader.parquet(*paths).select(*map(named, schema.names))

    def _conformed(self, rows: DataFrame) -> DataFrame:
        if not self.exists():
            return rows
        schema = StructType.fromJson(self._current["schema"])
        expected_layout = sorted(schema.names), self._current["partition_by"]
        if (sorted(rows.columns), self.partition_by) != expected_layout:
            raise SchemaError(
                f"{self._data.uri} has the columns and partitioning {expected_layout}"
            )
        return rows.to(schema)

    def _write(self, rows: DataFrame, arranged: bool = False) -> list[_Folder]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        target = self._data / write_dir
        if self.partition_by is None:
            rows.write.parquet(target.uri)
            return [(write_dir, "")]
        # Rebalancing coalesces a small partition into one file and splits a large one.
        balanced_df = rows if arranged else rows.hint("rebalance", self.partition_by)
        balanced_df.write.partitionBy(self.partition_by).parquet(target.uri)
        return [(write_dir, part) for part in target.names()]

    def _commit(self, schema: StructType, folders: list[_Folder], note: dict) -> Table:
        commit = {
            "version": self._current["version"] + 1,
            "schema": schema.toNullable().jsonValue(),
            "partition_by": self.partition_by,
            "folders": folders,
            "note": note,
        }
        self._commits.add_file(f"{commit['version']:08d}.json", json.dumps(commit))
        self._current = commit
        return self
