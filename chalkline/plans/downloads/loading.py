"""Load typed tables from downloaded CSV files whose column order and count vary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.dates import iso_date
from chalkline.functions.guards import first_matching_rule, unreadable
from chalkline.functions.numbers import money, plain_integer, plain_number
from chalkline.functions.text import is_full_match, nullify_sentinels
from chalkline.jobs import job
from chalkline.operators.columns import lowercase_strings
from chalkline.plans.downloads.staging import read_downloads
from chalkline.sources.csv_files import explode_csv_records

# Maps each amount column to its header in the land grant files.
LAND_GRANT_AMOUNTS = {
    "total_acres": "Total acres",
    "endowment": "Endowment raised",
    "remaining_acres": "Remaining acres",
    "royalties": "Royalties raised, FY 2019",
}
# Lowercase placeholders that mark a missing amount in those files.
LAND_GRANT_PLACEHOLDERS = ("n/a", "unknown")
COLLEGE_COLUMNS = (
    "date",
    "state",
    "county",
    "college",
    "cases",
    "staff_cases",
    "notes",
)


@job
def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one type per column of each CSV source, from every value in all of its files.

    The type is the narrowest of ``empty``, ``bigint``, ``double`` and ``string`` that fits. There
    is no sampling, because a single nonconforming value outside the sample can break a later load.
    """
    files = read_downloads(spark, data_dir).filter(F.col("status") == "ok")
    names, position = F.col("names"), F.col("place")
    columns = files.withColumn("names", F.transform("header", F.lower)).select(
        "source", "names", "records", F.posexplode(names).alias("place", "column_name")
    )
    fields = F.transform("records", lambda record: F.get(record, position))
    columns = columns.withColumn("values", F.filter(fields, lambda value: value != ""))
    column_stats = columns.groupBy("source", "column_name").agg(
        F.count_if(F.array_position(names, F.col("column_name")) == position + 1).alias(
            "n_files"
        ),
        F.sum(F.array_size("values")).alias("n_values"),
        F.every(F.forall("values", lambda v: is_full_match(v, r"-?\d{1,18}"))).alias(
            "whole"
        ),
        F.every(F.forall("values", lambda v: plain_number(v).isNotNull())).alias(
            "numeric"
        ),
    )
    type_rules = {
        "empty": F.col("n_values") == 0,
        "bigint": F.col("whole"),
        "double": F.col("numeric"),
    }
    inferred_type = first_matching_rule(type_rules, otherwise="string")
    return column_stats.withColumn("inferred_type", inferred_type).drop(
        "whole", "numeric"
    )


@job
def land_grant_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained land grant files, parsing text such as ``$12,500`` as numbers.

    Placeholders become null. Other unparseable text also becomes null but is counted in
    ``n_unreadable``, so that typos can be distinguished from unknown amounts.
    """
    files = read_downloads(spark, data_dir, "land_grants")
    headers = {"institution": "Institution", **LAND_GRANT_AMOUNTS}
    records = lowercase_strings(explode_csv_records(files, ["file_id"], headers))
    raw_amounts = {
        n: nullify_sentinels(F.col(n), *LAND_GRANT_PLACEHOLDERS)
        for n in LAND_GRANT_AMOUNTS
    }
    n_unreadable = sum(
        unreadable(text, money(text)).cast("int") for text in raw_amounts.values()
    )
    return records.select(
        "file_id",
        "record_no",
        "institution",
        *[money(text).alias(name) for name, text in raw_amounts.items()],
        n_unreadable.alias("n_unreadable"),
    )


@job
def college_files_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the college case files by column name; missing or malformed values become null."""
    files = read_downloads(spark, data_dir, "colleges")
    records = explode_csv_records(
        files, ["file_id"], {name: name for name in COLLEGE_COLUMNS}
    )
    return lowercase_strings(records).withColumns(
        {
            "date": iso_date(F.col("date")),
            "county": nullify_sentinels(F.col("county"), "unknown"),
            "cases": plain_integer(F.col("cases")),
            "staff_cases": plain_integer(F.col("staff_cases")),
        }
    )
