"""Load dBASE files and JSON records into typed tables without a declared schema.

Each record is represented as an array of ``fields``, each with a ``name``, ``type`` and ``text``.
Value types are aggregated per field name, and only the inferred schema is collected to the driver.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, StringType, StructType

from chalkline.functions.guards import first_matching_rule
from chalkline.functions.text import named
from chalkline.jobs import job
from chalkline.operators.reshape import union_all
from chalkline.plans.series.responses import RECORD_SCHEMAS
from chalkline.runtime import (
    add_columns_with_pushdown_barrier,
    materialize,
    run_concurrently,
    repartition_small_scan,
)
from chalkline.sinks.output import JobOutput
from chalkline.sources import dbase
from chalkline.sources.inputs import read_input
from chalkline.sources.responses import check_responses, rejected_responses

SPARK_TYPES = {
    "text": StringType(),
    "number": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
}
DBASE_TABLE = "canopy"

_VALUE_SCHEMA = "table_name string, column_name string, data_type string, value string, amount double"


def extract_json_fields(checked_responses: DataFrame) -> DataFrame:
    """Extract the fields of JSON objects in valid responses, using ``kind`` as ``table_name``."""

    def parse_field(entry: Column) -> Column:
        variant_type = F.schema_of_variant(entry["value"])
        type_rules = {
            "number": variant_type.rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)"),
            "boolean": variant_type == "BOOLEAN",
            "text": variant_type != "VOID",
        }
        return F.struct(
            F.lower(entry["key"]).alias("name"),
            first_matching_rule(type_rules).alias("type"),
            entry["value"].try_cast("string").alias("text"),
        )

    records = checked_responses.select(
        F.col("kind").alias("table_name"), F.explode("records").alias("json")
    )
    entries = F.map_entries(F.from_json("json", "map<string,variant>"))
    json_objects = records.filter(F.col("json").startswith("{"))
    return (
        add_columns_with_pushdown_barrier(
            json_objects, fields=F.transform(entries, parse_field)
        )
        .drop("json")
        .dropna()
    )


def infer_column_types(fields: DataFrame) -> dict[str, dict[str, str]]:
    """Infer each table's column types, falling back to ``text`` if values share no single type."""
    common_type = F.when(F.min("type") == F.max("type"), F.min("type")).otherwise(
        "text"
    )
    schemas: dict[str, dict[str, str]] = {}
    observed_types = fields.select("table_name", "name", "type").distinct()
    for table, name, data_type in sorted(
        observed_types.groupBy("table_name", "name").agg(common_type).collect()
    ):
        schemas.setdefault(table, {})[name] = data_type
    return schemas


def build_typed_columns(
    records: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Build one typed column per field name, using the last value if a record repeats a name."""

    def build_column(name: str, data_type: str) -> Column:
        text = F.try_element_at(
            F.filter("fields", lambda f: f["name"] == name), F.lit(-1)
        )["text"]
        if data_type == "text":
            return text
        return dbase.typed(
            F.substring(text, 1, 1) if data_type == "boolean" else text,
            SPARK_TYPES[data_type],
        )

    return records.select(*[build_column(*item) for item in column_types.items()]).toDF(
        *column_types
    )


@job
def ingest_all_fields(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest every field of the histogram files and saved API records, and profile each column.

    Writes ``all_fields/canopy`` and one table per response kind. ``total`` is a checksum for
    validating copies: the sum of a numeric column's values, or of a text column's lengths.
    """
    out = JobOutput(spark, out_dir, "ingest_all_fields")
    files = materialize(
        dbase.split_tables(
            repartition_small_scan(read_input(spark, data_dir, "canopy_files"))
        )
    )
    out.report(
        "rejected_files",
        files.select("path", F.col("problem").alias("reason")).dropna(),
    )
    responses = repartition_small_scan(read_input(spark, data_dir, "api_responses"))
    checked_responses = materialize(check_responses(responses, list(RECORD_SCHEMAS)))
    out.report("rejected_responses", rejected_responses(checked_responses))

    type_code = F.col("type")
    dbase_table_name = F.lit(DBASE_TABLE)
    type_rules = {
        "number": type_code.isin("N", "F"),
        "date": type_code == "D",
        "boolean": type_code == "L",
    }
    dbase_fields = files.filter(F.col("problem").isNull()).select(F.inline("spans"))
    dbase_fields = dbase_fields.withColumns(
        {
            "table_name": dbase_table_name,
            "type": first_matching_rule(type_rules, "text"),
        }
    )
    json_records = materialize(extract_json_fields(checked_responses))
    schemas = infer_column_types(
        union_all(dbase_fields, json_records.select("table_name", F.inline("fields")))
    )
    records = union_all(
        json_records,
        dbase.table_fields(files).withColumn("table_name", dbase_table_name),
    )

    def write_and_unpivot(name: str, column_types: Mapping[str, str]) -> DataFrame:
        rows = build_typed_columns(
            records.filter(F.col("table_name") == name), column_types
        )
        table = out.table(
            f"all_fields/{quote(name, safe='').replace('.', '%2E')}"
        ).replace(rows)
        return _unpivot_values(table.read(), name, column_types)

    unpivoted_dfs = run_concurrently(
        spark,
        *[functools.partial(write_and_unpivot, *item) for item in schemas.items()],
    )
    values = union_all(
        spark.createDataFrame([], _VALUE_SCHEMA).limit(0), *unpivoted_dfs
    )
    return values.groupBy("table_name", "column_name", "data_type").agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        F.count_distinct("value").alias("n_distinct"),
        F.sum("amount").alias("total"),
    )


def _unpivot_values(
    rows: DataFrame, table_name: str, column_types: Mapping[str, str]
) -> DataFrame:
    def build_value_struct(name: str, data_type: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        value = named(name) + 0.0 if data_type == "number" else named(name)
        amount = {"number": value, "text": F.length(value)}.get(data_type, F.lit(None))
        fields = F.lit(table_name), F.lit(name), F.lit(data_type), value, amount
        return F.struct(*fields).cast(StructType.fromDDL(_VALUE_SCHEMA))

    return rows.select(
        F.inline(F.array(*[build_value_struct(*item) for item in column_types.items()]))
    )
