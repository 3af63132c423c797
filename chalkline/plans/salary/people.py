"""Track employees across HR exports. A person is keyed by institution, name and hire date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.guards import first_matching_rule
from chalkline.jobs import job
from chalkline.operators.columns import tag_source
from chalkline.operators.joins import keep_matching
from chalkline.operators.reshape import union_all
from chalkline.plans.salary.roster import (
    HIRE_DATE,
    load_roster,
    drop_malformed_hire_dates,
)
from chalkline.plans.salary.workbooks import standardize_workbooks
from chalkline.runtime import materialize
from chalkline.sinks.output import JobOutput
from chalkline.sinks.table import Table
from chalkline.sources.inputs import read_input

PERSON_KEY = ["institution_name", "last_name", "first_name", HIRE_DATE]


def compute_pay_per_export(roster: DataFrame) -> DataFrame:
    """Return each person's highest salary per export as ``pay``, dropping rows with null keys."""
    grouped = roster.dropna(subset=PERSON_KEY).groupBy(*PERSON_KEY, "export_date")
    return grouped.agg(F.max("annual_salary").alias("pay"))


def collect_export_dates(df: DataFrame) -> list[dt.date]:
    """Collect the distinct export dates in ascending order; there is at most one export per day."""
    return sorted(date for (date,) in df.select("export_date").distinct().collect())


def extend_history(history: Table, pay: DataFrame) -> Table:
    """Merge the exports in ``pay`` that are newer than the last loaded one into the history table.

    The table is partitioned by ``valid_to``, so only the open periods are read and rewritten.
    """
    export_date = F.col("export_date")
    valid_from = F.col("valid_from")
    last_export = history.note.get("last_export")
    rows = pay.withColumn("valid_from", export_date)
    if last_export is not None:
        last_export = dt.date.fromisoformat(last_export)
        open_periods = (
            history.read().filter(F.col("valid_to").isNull()).drop("valid_to")
        )
        rows = union_all(
            rows.filter(export_date > last_export),
            open_periods.withColumn("export_date", F.lit(last_export)),
        )
    export_dates = collect_export_dates(rows)
    if export_dates == [last_export]:
        return history

    person_window = Window.partitionBy(*PERSON_KEY).orderBy(export_date)
    period_continues = F.lead(export_date).over(person_window) == F.col("valid_to")
    period_continues &= F.lead("pay").over(person_window).eqNullSafe(F.col("pay"))
    periods = (
        rows.withColumn("valid_to", _next_export_date(export_dates))
        .withColumn("ends", ~period_continues.eqNullSafe(True))
        .withColumn(
            "valid_from", F.when(F.lag("ends", 1, True).over(person_window), valid_from)
        )
        .withColumn("valid_from", F.max(valid_from).over(person_window))
        .filter("ends")
        .select(*PERSON_KEY, "valid_from", "valid_to", "pay")
    )
    new_last_export = export_dates[-1].isoformat() if export_dates else None
    return history.replace_partitions(periods, last_export=new_last_export)


@job
def salary_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain an SCD Type 2 table with each person's periods of unchanged pay.

    A period ends when the pay changes or the person is missing from an export. Older exports are
    backfilled in one batch and the latest is loaded in another; already loaded exports are skipped.
    """
    pay = materialize(compute_pay_per_export(load_roster(spark, data_dir)))
    out = JobOutput(spark, out_dir, "salary_history")
    history = out.table("salary_history", partition_by="valid_to")
    latest_export = pay.agg(F.max("export_date")).first()[0]
    extend_history(history, pay.filter(F.col("export_date") < latest_export))
    return extend_history(history, pay).read()


@job
def salary_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the new workbooks against the latest stored export for joiners, leavers and pay changes.

    Only institutions present in both snapshots are compared, so a rejected workbook does not
    produce false leavers.
    """
    stored = drop_malformed_hire_dates(load_roster(spark, data_dir))
    old_df = stored.filter(
        F.col("export_date") == stored.agg(F.max("export_date")).first()[0]
    )
    new_df = standardize_workbooks(read_input(spark, data_dir, "salary_workbooks"))
    is_old = F.col("side") == "old"
    salary = F.col("annual_salary")
    people = materialize(
        union_all(tag_source(old_df, "side", "old"), tag_source(new_df, "side", "new"))
        .dropna(subset=PERSON_KEY)
        .groupBy(*PERSON_KEY)
        .agg(
            F.bool_or(is_old).alias("in_old"),
            F.bool_or(~is_old).alias("in_new"),
            F.max(F.when(is_old, salary)).alias("old_pay"),
            F.max(F.when(~is_old, salary)).alias("new_pay"),
        )
    )
    institutions = people.groupBy("institution_name").agg(
        (F.bool_or("in_old") & F.bool_or("in_new")).alias("comparable")
    )
    change_type = first_matching_rule(
        {
            "joined": ~F.col("in_old"),
            "left": ~F.col("in_new"),
            "pay_changed": ~F.col("old_pay").eqNullSafe(F.col("new_pay")),
        }
    )
    changes = people.select(
        *PERSON_KEY, change_type.alias("change"), "old_pay", "new_pay"
    )
    comparable_institutions = institutions.filter("comparable")
    return keep_matching(
        changes.dropna(subset="change"),
        comparable_institutions,
        "institution_name",
        hot_keys=True,
    )


@job
def hire_year_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount, mean pay and retention into the next export, per export and hire year."""
    pay = materialize(compute_pay_per_export(load_roster(spark, data_dir)))
    next_export = _next_export_date(collect_export_dates(pay))
    next_seen = F.lead("export_date").over(
        Window.partitionBy(*PERSON_KEY).orderBy("export_date")
    )
    retained = F.when(
        next_export.isNotNull(), next_seen.eqNullSafe(next_export).cast("int")
    )
    return (
        pay.withColumn("stays", retained)
        .groupBy("export_date", F.year(HIRE_DATE).alias("hire_year"))
        .agg(
            F.count("*").alias("n_people"),
            F.avg("pay").alias("mean_pay"),
            F.sum("stays").alias("n_stayed"),
        )
    )


def _next_export_date(export_dates: list[dt.date]) -> Column:
    date_array = F.lit(export_dates).cast("array<date>")
    return F.get(
        date_array, F.array_position(date_array, F.col("export_date")).cast("int")
    )
