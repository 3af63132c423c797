"""Record linkage: identify the HR export rows that belong to the same person.

There are no pairwise comparisons. Each identified person is indexed under the match keys used by
incomplete rows, and an incomplete row is linked if its key matches exactly one person.
A common name therefore costs one aggregate row instead of a quadratic number of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.guards import first_matching_rule
from chalkline.functions.text import folded
from chalkline.jobs import job
from chalkline.operators.joins import look_up
from chalkline.operators.reshape import union_all
from chalkline.plans.salary.people import PERSON_KEY
from chalkline.plans.salary.roster import HIRE_DATE, load_roster
from chalkline.plans.salary.workbooks import parse_workbook_rows
from chalkline.runtime import (
    broadcast_if_small,
    materialize,
    materialize_and_broadcast_if_small,
)
from chalkline.sources.inputs import read_input

RECORD_COLUMNS = [
    "export_date",
    *PERSON_KEY,
    "age",
    "job_category",
    "annual_salary",
    "home_department",
    "working_title",
]
# Minimum number of non-null match fields (the four identity fields and age) needed to link a row.
MIN_MATCH_FIELDS = 3

_IDENTITY_FIELDS = ["institution", "last", "first", "hired"]
_MATCH_FIELDS = [*_IDENTITY_FIELDS, "born"]
_MAX_AGE = 120


def link_records(records: DataFrame) -> DataFrame:
    """Prepend ``person_id`` and ``link`` (the linkage status) to standardized rows."""
    profiled_records = materialize(_add_profile(records))
    profiles = _assign_person_ids(profiled_records.select("profile").distinct())
    profiles = materialize(profiles.select("profile", "own_id", "identified"))
    profiles = profiles.select("*", "profile.*")

    identified = F.col("identified")
    incomplete_profiles = profiles.filter(~identified & F.col("row").isNull())
    matches = _find_unique_matches(incomplete_profiles, profiles.filter(identified))
    link_rules = {"identified": identified, "completed": F.col("match").isNotNull()}
    person_ids = profiles.join(matches, "profile", "left").select(
        "profile",
        F.coalesce("match", "own_id").alias("person_id"),
        first_matching_rule(link_rules, otherwise="unresolved").alias("link"),
    )
    identified = look_up(profiled_records, person_ids, "profile", hot_keys=True)
    return identified.select("person_id", "link", *records.columns)


@job
def staff_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a person id to every row of the stored exports and the new workbooks.

    Rows with the same institution, name and hire date are one person, unless their ages imply
    different birth dates; their ``link`` is ``identified``. A row missing some of these fields is
    ``completed`` if the rest match exactly one person, with the department as a tiebreaker.
    Otherwise it is ``unresolved`` and shares its id only with equivalent rows.
    """
    stored_records = load_roster(spark, data_dir)
    new_records = parse_workbook_rows(read_input(spark, data_dir, "salary_workbooks"))
    return link_records(
        union_all(
            stored_records.select(*RECORD_COLUMNS), new_records.select(*RECORD_COLUMNS)
        )
    )


def _add_profile(records: DataFrame) -> DataFrame:
    """Add a ``profile`` struct of normalized person attributes.

    If too few match fields are non-null, the whole row is included as JSON as a fallback key.
    """

    def normalize_name(column: str) -> Column:
        return F.nullif(folded(F.col(column)), F.lit(""))

    age = F.when(F.col("age").between(0, _MAX_AGE), F.col("age"))
    attributes = {
        "institution": normalize_name("institution_name"),
        "last": normalize_name("last_name"),
        "first": normalize_name("first_name"),
        "hired": F.col(HIRE_DATE),
        "born": F.year("export_date") - age,
        "department": normalize_name("home_department"),
    }
    n_known = sum(F.col(field).isNotNull().cast("int") for field in _MATCH_FIELDS)
    fallback_key = F.when(
        n_known < MIN_MATCH_FIELDS, F.to_json(F.struct(*records.columns))
    )
    profile = F.struct(*attributes, fallback_key.alias("row"))
    return records.withColumns(attributes).select(
        *records.columns, profile.alias("profile")
    )


def _assign_person_ids(profiles: DataFrame) -> DataFrame:
    """Assign one id to profiles with equal identity fields and equal or consecutive birth years.

    Export year minus age can take two adjacent values for one person, so a wider gap indicates a
    different person with the same name.
    """
    identity_key = [*_IDENTITY_FIELDS, "row"]
    profiles = profiles.select("profile", "profile.*").withColumn(
        "cohort", F.struct(*identity_key, "born")
    )
    birth_year = F.col("born")
    identity_window = Window.partitionBy(*identity_key)
    birth_year_window = identity_window.orderBy(birth_year)
    is_new_person = ~(
        birth_year - F.lag(birth_year).over(birth_year_window) <= 1
    ).eqNullSafe(True)
    # A person whose age is always null is identified by the other fields alone.
    is_identified = birth_year.isNotNull() | (
        F.count(birth_year).over(identity_window) == 0
    )
    for field in _IDENTITY_FIELDS:
        is_identified &= F.col(field).isNotNull()
    cohorts = (
        profiles.select("cohort")
        .distinct()
        .select("cohort", "cohort.*")
        .withColumn("earliest", F.when(is_new_person, birth_year))
        .withColumn("earliest", F.max("earliest").over(birth_year_window))
        .select(
            "cohort",
            F.md5(F.to_json(F.struct(*identity_key, "earliest"))).alias("own_id"),
            is_identified.alias("identified"),
        )
    )
    return look_up(profiles, cohorts, "cohort", hot_keys=True).drop("cohort")


def _find_unique_matches(
    incomplete_profiles: DataFrame, people: DataFrame
) -> DataFrame:
    """Return the person id, as ``match``, of each incomplete profile with exactly one match."""
    known_mask = F.struct(
        *[F.col(field).isNotNull().alias(field) for field in _MATCH_FIELDS]
    )
    query_profiles = incomplete_profiles.withColumn("known", known_mask)
    birth_year = F.col("born")
    candidate_years = F.when(
        F.col("known.born"), F.sequence(birth_year - 1, birth_year + 1)
    )
    candidates = _get_match_candidates(people, query_profiles).withColumn(
        "born", F.explode_outer(candidate_years)
    )
    unique_matches = (
        _add_match_keys(candidates)
        .join(
            materialize_and_broadcast_if_small(
                _add_match_keys(query_profiles).select("key").distinct()
            ),
            "key",
            "left_semi",
        )
        .groupBy("key")
        .agg(F.min("own_id").alias("match"), F.max("own_id").alias("last_match"))
        .filter(F.col("match") == F.col("last_match"))
    )
    matches = look_up(
        _add_match_keys(query_profiles), unique_matches, "key", hot_keys=True
    )
    return matches.groupBy("profile").agg(F.min("match").alias("match"))


def _get_match_candidates(people: DataFrame, query_profiles: DataFrame) -> DataFrame:
    """Return candidate people, once per ``known`` field pattern on which a query may match them.

    Most people match no query, so only hashed blocking keys are shuffled to find the candidates. A
    hash collision only adds a false positive, which the full key comparison later removes.
    """
    identity_mask = F.struct(
        *[F.col("known")[field].alias(field) for field in _IDENTITY_FIELDS]
    )
    blocking_key = F.xxhash64(
        "shown", *[F.when(F.col("shown")[f], F.col(f)) for f in _IDENTITY_FIELDS]
    )
    query_keys = query_profiles.withColumn("shown", identity_mask).select(
        blocking_key.alias("clue"), "shown", "known"
    )
    query_keys = materialize(query_keys.distinct())
    # Four nullable identity fields give at most 16 patterns.
    patterns = query_keys.agg(F.collect_set("shown")).scalar()
    people = people.withColumn("identity", F.xxhash64(*_IDENTITY_FIELDS))
    patterns_by_identity = (
        people.withColumn("patterns", patterns)
        .withColumn("shown", F.explode("patterns"))
        .select("identity", blocking_key.alias("clue"))
        .join(broadcast_if_small(query_keys.drop("shown"), query_keys.count()), "clue")
        .groupBy("identity")
        .agg(F.collect_set("known").alias("known"))
    )
    candidates = look_up(people, patterns_by_identity, "identity", hot_keys=True)
    return candidates.withColumn("known", F.explode("known"))


def _add_match_keys(profiles: DataFrame) -> DataFrame:
    """Key each profile by its ``known`` fields, once with and once without its department."""
    fields = [
        F.when(F.col("known")[field], F.col(field)).alias(field)
        for field in _MATCH_FIELDS
    ]
    departments = F.array_distinct(F.array("department", F.lit(None)))
    exploded = profiles.withColumn("department", F.explode(departments))
    return exploded.withColumn("key", F.struct("known", *fields, "department"))
