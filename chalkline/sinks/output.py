"""Job output directory layout."""

from __future__ import annotations

import logging
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from chalkline.errors import OutputError
from chalkline.runtime import get_shared_dir
from chalkline.sinks.table import Table
from chalkline.storage import Location

log = logging.getLogger(__name__)


class JobOutput:
    """A job's output directory, containing ``tables/``, ``reports/`` of rejected data, and exports.

    If ``out_dir`` is omitted, a new directory under the session's shared directory is used. Reuse
    the same ``out_dir`` to let a job update its tables or resume. Jobs with the same directory
    share tables, while reports are namespaced by ``job``.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None, job: str = ""):
        self.spark = spark
        self._reports = posixpath.join("reports", job)
        self.root = Location(
            spark, out_dir or f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"
        ).uri

    def of(self, job: str) -> JobOutput:
        """Return an output with the same root and with reports namespaced by ``job``."""
        return JobOutput(self.spark, self.root, job)

    def of_stream(self, job: str) -> JobOutput:
        """Return a dedicated output for a stream, whose tables must match its checkpoint."""
        return JobOutput(self.spark, self.path(f"streams/{job}"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_path(self, name: str) -> str:
        """Return an export path, raising if it exists so that separate exports are never mixed."""
        if Location(self.spark, self.path(name)).exists():
            raise OutputError(
                f"{self.path(name)} exists already; export to another folder"
            )
        return self.path(name)

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, self.path(f"tables/{name}"), partition_by)

    def report(self, name: str, df: DataFrame) -> Table:
        """Write a report of rejected inputs or other findings, replacing the previous run's."""
        table = self.report_table(name).replace(df)
        if log.isEnabledFor(logging.INFO):
            log.info("%d rows in %s", table.read().count(), self._report_path(name))
        return table

    def report_rare(self, name: str, df: DataFrame) -> int:
        """Return the row count of ``df``, which should be cheap to compute and usually empty.

        Calls :meth:`report` only if there are rows or a previous report needs replacing.
        """
        n_rows = 0 if df.isEmpty() else df.count()
        if n_rows or self.report_table(name).exists():
            self.report(name, df)
        return n_rows

    def report_table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, self._report_path(name), partition_by)

    def _report_path(self, name: str) -> str:
        return self.path(posixpath.join(self._reports, name))
