"""Corpus table schemas and DataFrame helpers shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.text import named
from chalkline.operators.columns import require_columns
from chalkline.runtime import get_shared_dir

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string"},
    "url_labels": {"url": "string", "blocked": "boolean"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet``, casting the required ones to their schema types."""
    df = require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLE_SCHEMAS[name], name
    )
    typed_df = df.withColumns(
        {c: F.col(c).cast(dtype) for c, dtype in TABLE_SCHEMAS[name].items()}
    )
    cores = spark.sparkContext.defaultParallelism
    return (
        typed_df.repartition(cores, next(iter(TABLE_SCHEMAS[name])))
        if _underutilizes_cores(df, cores)
        else typed_df
    )


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize wide rows as Parquet in the shared directory so later reads can prune columns."""
    spark = df.sparkSession
    path = f"{get_shared_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def row_key() -> Column:
    """Return a document key that tolerates null or duplicate IDs and avoids shuffling the text."""
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("digest"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the ID string's CRC-32 modulo ``num_folds`` is ``fold``; false if null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def passthrough_columns(df: DataFrame, output_names: Iterable[str]) -> list[Column]:
    """Return the columns not overwritten by ``output_names``, which must be lowercase."""
    overwritten = set(output_names)
    return [named(column) for column in df.columns if column.lower() not in overwritten]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once regardless of later filters."""
    fields = F.inline(F.array(struct_col))
    return df.select(*passthrough_columns(df, df.select(fields).columns), fields)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _underutilizes_cores(scan_df: DataFrame, cores: int) -> bool:
    """Return whether at least half the cores would be idle. Splits within a row group are empty."""
    if 2 * len(scan_df.inputFiles()) > cores:
        return False
    partition_ids_df = scan_df.select(F.spark_partition_id().alias("split"))
    return 2 * partition_ids_df.agg(F.size(F.collect_set("split"))).first()[0] <= cores
