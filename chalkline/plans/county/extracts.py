"""Export county extracts: each student gets the counties of one randomly sampled state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.errors import DataQualityError
from chalkline.functions.randomness import DEFAULT_SEED
from chalkline.jobs import job
from chalkline.operators.aggregates import empty_columns, group_eligibility, latest_rows
from chalkline.operators.columns import normalize_names, require_columns
from chalkline.operators.joins import enrich
from chalkline.operators.sampling import draw
from chalkline.plans import CLASS_SIZE
from chalkline.plans.county.dataset import (
    ANSWERS,
    DATASET_COLUMNS,
    SHARES,
    load_dataset,
    rebuild_dataset,
)
from chalkline.plans.downloads.loading import college_files_union
from chalkline.runtime import materialize
from chalkline.sinks.handouts import ExtractFiles
from chalkline.sinks.output import JobOutput
from chalkline.sources.csv_files import read_csv
from chalkline.sources.inputs import read_input

# Minimum number of counties a state needs to give a student enough data to analyse.
MIN_COUNTIES = 15
_RECEIPT_SCHEMA = "seed bigint, state string, written_in int"


def compute_state_counts(dataset: DataFrame) -> DataFrame:
    """Compute each state's county count, non-null share counts, total ``cases`` and eligibility."""
    total_cases = F.sum("cases").alias("cases")
    counts = group_eligibility(dataset, ["state"], SHARES, MIN_COUNTIES, [total_cases])
    return counts.withColumnRenamed("n_rows", "n_counties")


def get_county_extract_files(output: JobOutput, workbooks: bool = True) -> ExtractFiles:
    """Return the file naming and layout configuration for the county extracts."""
    return ExtractFiles(
        output, "county", "state", DATASET_COLUMNS, ["county"], workbooks
    )


def sample_states(
    eligible_states: DataFrame,
    output: JobOutput,
    n: int,
    seed: int,
    replace: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Sample one eligible state per ``sample_id`` for an export to ``output``.

    Raises if a sampled state has an all-null share, or if the directory holds a different sample.
    """
    samples = materialize(draw(eligible_states, ["state"], n, seed, replace, weight))
    if weight is not None and eligible_states.filter(F.col(weight) > 0).isEmpty():
        raise DataQualityError(f"no eligible state has a positive {weight}")
    null_columns = empty_columns(samples, SHARES).select(
        "sample_id", "state", "column_name"
    )
    if output.report_rare("empty_columns", null_columns):
        raise DataQualityError(
            f"drawn states lack a share entirely, so nothing is written; see {output.root}"
        )
    get_county_extract_files(output).claim(n, seed=seed, replace=replace, weight=weight)
    return samples.withColumn("sample_id", F.col("sample_id").cast("int"))


def export_states(
    dataset: DataFrame,
    output: JobOutput,
    n: int,
    seed: int,
    replace: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Sample ``n`` states, write a CSV and a workbook for each, and read the CSV files back."""
    files = get_county_extract_files(output)
    files.write(
        dataset,
        sample_states(_get_eligible_states(dataset), output, n, seed, replace, weight),
    )
    return files.read(range(n), dataset.schema)


def export_by_weights(
    dataset: DataFrame,
    output: JobOutput,
    weights: DataFrame | None = None,
    n: int | None = None,
    fraction: float | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export a weighted sample of states and return one summary row per extract.

    ``weights`` has the columns ``state`` and ``weight``; without it, sampling is uniform. Pass
    either ``n`` or a ``fraction`` of the eligible states (the count is rounded half to even). A
    state with a missing, null or zero weight is never sampled. Raises if ``weights`` has duplicate
    states, or if an eligible state has a negative or infinite weight.
    """
    if (n is None) == (fraction is None):
        raise ValueError("give either n or fraction")
    eligible_states = _get_eligible_states(dataset)
    if weights is None:
        eligible_states = eligible_states.withColumn("weight", F.lit(1.0))
    else:
        require_columns(weights, ["state", "weight"], "the table of weights")
        weights = weights.select(
            F.lower("state").alias("state"), F.col("weight").cast("double")
        )
        weights = materialize(weights.dropna(subset="state"))
        if (
            duplicate := weights.groupBy("state")
            .count()
            .filter(F.col("count") > 1)
            .first()
        ):
            raise DataQualityError(
                f"the weights list {duplicate.state!r} more than once"
            )
        eligible_states = materialize(enrich(eligible_states, weights, "state"))
    n = round(fraction * eligible_states.count()) if n is None else n

    samples = sample_states(eligible_states, output, n, seed, weight="weight")
    files = get_county_extract_files(output)
    files.write(dataset, samples)
    summary = _count_extract_rows(files.read(range(n), dataset.schema)).join(
        samples, ["sample_id", "state"]
    )
    return summary.select("sample_id", "state", "weight", "n_rows")


def resume_export(
    dataset: DataFrame,
    output: JobOutput,
    n: int,
    seed: int,
    stop_after: int | None = None,
) -> DataFrame:
    """Write the pending CSV extracts with ``sample_id < n`` and summarize all completed extracts.

    Each task checkpoints a completed extract by writing a receipt with its seed, state and run
    number, so completed extracts survive a failed write or a killed job. A file without a receipt
    is always rewritten. ``stop_after`` limits the number of extracts written in this run.
    """
    files = get_county_extract_files(output, workbooks=False)
    samples = sample_states(_get_eligible_states(dataset), output, n, seed)
    completed = files.receipts(_RECEIPT_SCHEMA)
    run_number = completed.agg(F.zeroifnull(F.max("written_in"))).first()[0] + 1
    pending = samples.join(completed, "sample_id", "left_anti")
    if stop_after is not None:
        pending = pending.orderBy("sample_id").limit(stop_after)
    receipt = F.struct(
        F.lit(seed).alias("seed"), "state", F.lit(run_number).alias("written_in")
    )
    files.write(dataset, pending, receipt=receipt)

    # Safe to collect to the driver: there are at most ``n`` receipts.
    extract_runs = (
        files.receipts(_RECEIPT_SCHEMA).select("sample_id", "written_in").toArrow()
    )
    row_counts = _count_extract_rows(
        files.read(extract_runs["sample_id"].to_pylist(), dataset.schema)
    )
    return row_counts.join(output.spark.createDataFrame(extract_runs), "sample_id")


@job
def state_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the states eligible for export: those with at least 15 counties and some mask data."""
    return compute_state_counts(load_dataset(spark, data_dir)).select(
        "state",
        "n_counties",
        *[
            F.col(f"n_{share}").alias(f"n_{answer}")
            for share, answer in zip(SHARES, ANSWERS)
        ],
        F.col("n_filled").alias("n_survey_cells"),
        "eligible",
    )


@job
def coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the share columns that are all null for a state; sampling that state fails an export."""
    null_columns = empty_columns(
        compute_state_counts(load_dataset(spark, data_dir)), SHARES
    )
    return null_columns.select(
        "state", "column_name", "n_counties", F.col("eligible").alias("blocks_export")
    )


@job
def state_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int = CLASS_SIZE,
    seed: int = DEFAULT_SEED,
    replace: bool = True,
    weight: str | None = None,
    from_downloads: bool = False,
) -> DataFrame:
    """Sample a state for each of ``n`` students and write its counties as CSV and as a workbook.

    ``weight`` may be ``cases`` or ``n_counties``. With ``from_downloads`` the dataset is rebuilt
    from the downloaded files first. Nothing is written if no state is eligible, or if a sampled
    state has an all-null share column. Returns the extracts read back from the CSV files.
    """
    output = JobOutput(spark, out_dir, "state_extracts")
    if from_downloads:
        dataset = rebuild_dataset(read_input(spark, data_dir, "csv_downloads"), output)
    else:
        dataset = load_dataset(spark, data_dir, output)
    return export_states(materialize(dataset), output, n, seed, replace, weight)


@job
def state_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int = CLASS_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export the state extracts and read them back from the workbooks instead of the CSV files."""
    output = JobOutput(spark, out_dir, "state_workbooks")
    exported = export_states(
        materialize(load_dataset(spark, data_dir, output)), output, n, seed
    )
    return get_county_extract_files(output).read_workbooks(exported.schema)


@job
def state_extracts_continue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int = CLASS_SIZE,
    seed: int = DEFAULT_SEED,
    stop_after: int | None = None,
) -> DataFrame:
    """Start or continue a resumable export; rerun with a larger ``n`` to add late students."""
    output = JobOutput(spark, out_dir, "state_extracts_continue")
    dataset = materialize(load_dataset(spark, data_dir, output))
    return resume_export(dataset, output, n, seed, stop_after)


@job
def state_extracts_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n: int = CLASS_SIZE,
    n_late: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a resumable export in three passes: stop halfway, finish, then add late students.

    The extracts match those of one uninterrupted run. ``written_in`` is each extract's run number.
    """
    output = JobOutput(spark, out_dir, "state_extracts_resume")
    dataset = materialize(load_dataset(spark, data_dir, output))
    resume_export(dataset, output, n, seed, stop_after=n // 2)
    resume_export(dataset, output, n, seed)
    return resume_export(dataset, output, n + n_late, seed)


@job
def extracts_by_user_weights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weights_csv: str | None = None,
    n: int | None = None,
    fraction: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Export states sampled by user-supplied weights, and list each extract with its row count.

    ``weights_csv`` has the columns ``state`` and ``weight``. Without it, a state's weight is the
    case count on its last row in the college files. Without ``n``, the sample size is
    ``fraction`` of the eligible states.
    """
    output = JobOutput(spark, out_dir, "extracts_by_user_weights")
    if weights_csv is None:
        colleges = college_files_union(spark, data_dir).withColumnRenamed(
            "cases", "weight"
        )
        weights = latest_rows(colleges, ["state"], ["file_id", "record_no"])
    else:
        weights = normalize_names(read_csv(spark, weights_csv, inferSchema=False))
    dataset = materialize(load_dataset(spark, data_dir, output))
    return export_by_weights(
        dataset, output, weights, n, fraction if n is None else None, seed
    )


def _get_eligible_states(dataset: DataFrame) -> DataFrame:
    return materialize(compute_state_counts(dataset).filter("eligible"))


def _count_extract_rows(extracts: DataFrame) -> DataFrame:
    return extracts.groupBy("sample_id", "state").agg(F.count("*").alias("n_rows"))
