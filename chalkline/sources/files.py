"""Load a directory of files as a DataFrame with one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_files(
    spark: SparkSession, directory: str, extension: str, stem: str = "*"
) -> DataFrame:
    """Recursively read matching files as ``path``, ``modified_at`` and binary ``content``."""
    extension_glob = "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    files_df = spark.read.load(
        directory,
        format="binaryFile",
        pathGlobFilter=f"{stem}.{extension_glob}",
        recursiveFileLookup=True,
    )
    return files_df.select(
        "path", files_df["modificationTime"].alias("modified_at"), "content"
    )
