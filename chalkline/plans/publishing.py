"""Publish the four datasets as tables, with a registry of their row counts and vintages."""

from __future__ import annotations

import functools
import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.errors import OutputError
from chalkline.jobs import job
from chalkline.operators.reshape import expand_counts
from chalkline.plans.canopy.histograms import load_population
from chalkline.plans.canopy.microdata import CELL_COLUMNS
from chalkline.plans.county.dataset import load_dataset
from chalkline.plans.salary.workbooks import standardize_workbooks
from chalkline.plans.series.panels import load_panels
from chalkline.runtime import materialize, run_concurrently
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import read_input

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """A dataset's loader, its vintage date column, and the columns excluded from publishing."""

    prepare: Callable[..., DataFrame]
    dated_by: str | None = None
    withheld: Sequence[str] = ()


def _load_canopy_cells(spark: SparkSession, data_dir: str, out: JobOutput) -> DataFrame:
    population = materialize(load_population(spark, data_dir, out))
    return expand_counts(population, "n_cells").select(*CELL_COLUMNS)


def _load_appointments(spark: SparkSession, data_dir: str, out: JobOutput) -> DataFrame:
    return standardize_workbooks(read_input(spark, data_dir, "salary_workbooks"), out)


DATASETS = {
    "county": Dataset(load_dataset, dated_by="last_record_on"),
    "panels": Dataset(load_panels, dated_by="date"),
    "canopy": Dataset(_load_canopy_cells),
    "salaries": Dataset(
        _load_appointments, dated_by="export_date", withheld=["export_date"]
    ),
}


@job
def publish_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    datasets: list[str] | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Publish the selected datasets and return the registry.

    Defaults to ``county``, ``panels``, ``canopy`` and ``salaries``. A dataset is registered once
    its table is fully written, and later runs skip it unless ``refresh`` is set. If one fails, the
    others are still published and the job raises at the end.
    """
    names = list(dict.fromkeys(datasets or DATASETS))
    if unknown := [name for name in names if name not in DATASETS]:
        raise ValueError(f"unknown datasets {unknown}; choose from {list(DATASETS)}")
    out = JobOutput(spark, out_dir, "publish_datasets")
    registry = out.table("register", partition_by="dataset")
    registry_lock = threading.Lock()
    failures = {}

    def publish(name: str) -> None:
        try:
            entry = _write_dataset(name, data_dir, out)
            with registry_lock:
                registry.replace_partitions(entry, **{name: "published"})
        except Exception as error:
            log.exception("could not publish %s", name)
            failures[name] = error

    pending = [name for name in names if refresh or name not in registry.note]
    run_concurrently(spark, *[functools.partial(publish, name) for name in pending])
    if failures:
        cause = ExceptionGroup("failed datasets", list(failures.values()))
        raise OutputError(f"could not publish {sorted(failures)}") from cause
    return registry.read()


def _write_dataset(name: str, data_dir: str, out: JobOutput) -> DataFrame:
    """Write the dataset's table and return its registry entry."""
    dataset = DATASETS[name]
    prepared_df = dataset.prepare(
        out.spark, data_dir, out=out.of(f"publish_datasets/{name}")
    )
    published_df = out.table(name).replace(prepared_df.drop(*dataset.withheld)).read()
    vintage = None
    if dataset.dated_by is not None:
        vintage_source_df = (
            prepared_df if dataset.dated_by in dataset.withheld else published_df
        )
        vintage = vintage_source_df.agg(F.max(dataset.dated_by)).first()[0]
    entry = published_df.agg(F.lit(name), F.count("*"), F.lit(vintage).cast("date"))
    return entry.toDF("dataset", "n_rows", "vintage")
