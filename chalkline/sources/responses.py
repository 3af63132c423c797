"""Validate saved JSON API responses and explode their record arrays into rows.

A response has an HTTP ``status``, a ``body``, and a ``kind``: the key in the body that is expected
to contain the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from chalkline.functions.guards import first_matching_rule
from chalkline.runtime import add_columns_with_pushdown_barrier

HTTP_OK = 200
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def check_responses(responses_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Replace ``body`` with a ``verdict`` and, if that is ``ok``, the ``records`` as JSON strings.

    The other verdicts are ``bad_status``, ``bad_json`` and ``no_records``. They distinguish a
    failed request from an empty result, since Spark reads both as no rows. Keys in ``kinds`` are
    parsed directly; any other key is looked up by parsing the whole body as a map.
    """
    kind = F.col("kind")
    records = F.from_json(
        F.from_json("body", "map<string,string>")[kind], "array<string>"
    )
    for key in kinds:
        records = F.when(kind == key, _parse_json_array(key, StringType())).otherwise(
            records
        )
    return _add_verdict(responses_df, records)


def parse_responses(responses_df: DataFrame, kind: str, schema: str) -> DataFrame:
    """Like :func:`check_responses` for a single kind, parsing ``records`` with ``schema``.

    Fields that are missing or do not match the declared type are null.
    """
    record_schema = StructType.fromDDL(schema)
    # A single non-object element makes the fast whole-array parse fail, so fall back per element.
    fallback = F.transform(
        _parse_json_array(kind, StringType()), lambda r: F.from_json(r, record_schema)
    )
    records = F.coalesce(_parse_json_array(kind, record_schema), fallback)
    return _add_verdict(responses_df.filter(F.col("kind") == kind), records)


def explode_response_records(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per record, with ``keep_cols``, a 0-based ``record_no`` and its fields."""
    records_df = parsed_df.select(
        *keep_cols, F.posexplode("records").alias("record_no", "_record")
    )
    return records_df.select(*keep_cols, "record_no", "_record.*")


def rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the responses whose verdict is not ``ok``."""
    return parsed_df.filter(F.col("verdict") != "ok").drop("records")


def _add_verdict(responses_df: DataFrame, records: Column) -> DataFrame:
    failure_rules = {
        "bad_status": ~F.col("status").eqNullSafe(HTTP_OK),
        "bad_json": ~_is_json_object(F.col("body")),
    }
    validated_df = add_columns_with_pushdown_barrier(
        responses_df, verdict=first_matching_rule(failure_rules)
    )
    validated_df = add_columns_with_pushdown_barrier(
        validated_df, records=F.when(F.col("verdict").isNull(), records)
    )
    records_verdict = F.when(F.col("records").isNull(), "no_records").otherwise("ok")
    return validated_df.withColumn(
        "verdict", F.coalesce("verdict", records_verdict)
    ).drop("body")


def _parse_json_array(key: str, element_type: DataType) -> Column:
    return F.from_json("body", StructType([StructField(key, ArrayType(element_type))]))[
        key
    ]


def _is_json_object(body: Column) -> Column:
    """Check whether ``body`` is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. The body is therefore
    wrapped in an array with a sentinel, which parses as the second element only if the body is a
    single complete value.
    """
    length = F.octet_length(body)
    wrapped = F.concat(
        F.lit("["), body, F.lit(',{"end":'), length.cast("string"), F.lit("}]")
    )
    items = F.from_json(wrapped, "array<struct<end:string>>", _STRICT_JSON_OPTIONS)
    is_complete = (F.array_size(items) == 2) & (
        F.get(items, 1)["end"] == length.cast("string")
    )
    return (body.rlike(r"\A\s*\{") & is_complete).eqNullSafe(True)
