"""Column-level data profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from chalkline.functions.text import named
from chalkline.runtime import get_in_memory_task_count

# Lowercase placeholder strings that sources use for missing values.
PLACEHOLDERS = ("", ".", "unknown", "n/a")
# Columns with up to roughly this many distinct values are pre-aggregated map-side.
LOW_CARDINALITY_THRESHOLD = 500_000
_CARDINALITY_ESTIMATE_ERROR = 0.15


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and distinct counts per column, plus string-specific metrics.

    A first pass counts nulls and estimates each column's cardinality. The estimate only selects
    the aggregation strategy; the reported counts are exact. String metrics (placeholder count and
    maximum length) are evaluated once per distinct value rather than once per row. ``df`` is read
    more than once, so materialize it if it is expensive to compute.
    """
    fields = df.schema.fields
    string_cols = [_cast_to_string(field) for field in fields]
    n_rows, non_null_counts, cardinalities = df.agg(
        F.count("*"),
        F.array(*[F.count(named(field.name)) for field in fields]),
        F.array(
            *[
                F.approx_count_distinct(col, _CARDINALITY_ESTIMATE_ERROR)
                for col in string_cols
            ]
        ),
    ).first()
    high_cardinality = [
        index
        for index, n_values in enumerate(cardinalities)
        if n_values > LOW_CARDINALITY_THRESHOLD
    ]
    low_cardinality = [
        index for index in range(len(fields)) if index not in high_cardinality
    ]

    def unpivot_columns(indexes: list[int]) -> DataFrame:
        stack_args = [
            arg for index in indexes for arg in (F.lit(index), string_cols[index])
        ]
        return df.select(
            F.stack(F.lit(len(indexes)), *stack_args).alias("index", "value")
        ).dropna()

    # Always emit a null count, even if zero, so that an empty table still gets a profile.
    counts = df.sparkSession.range(len(fields), numPartitions=1).select(
        F.col("id").cast("int").alias("index"),
        F.lit(None).cast("string").alias("value"),
        (n_rows - F.get(F.lit(non_null_counts), F.col("id").cast("int")))
        .cast("bigint")
        .alias("count"),
    )
    if low_cardinality:
        counts = counts.union(
            unpivot_columns(low_cardinality).groupBy("index", "value").count()
        )
    if high_cardinality:
        # Repartition first: map-side aggregation would hold nearly all of a split's values in memory.
        n_tasks = get_in_memory_task_count(
            df.sparkSession, sum(cardinalities[index] for index in high_cardinality)
        )
        repartitioned = unpivot_columns(high_cardinality).repartition(
            n_tasks, "index", "value"
        )
        counts = counts.union(repartitioned.groupBy("index", "value").count())

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_string = F.get(
        F.lit([isinstance(f.dataType, StringType) for f in fields]), "index"
    )
    is_placeholder = F.lower("value").isin(*PLACEHOLDERS)
    return (
        counts.groupBy("index")
        .agg(
            F.get(F.lit(df.columns), "index").alias("column_name"),
            F.sum("count").alias("n_rows"),
            count_rows_where(F.col("value").isNull()).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.when(is_string, count_rows_where(is_placeholder)).alias("n_placeholder"),
            F.when(is_string, F.max(F.length("value"))).alias("max_length"),
        )
        .drop("index")
    )


def _cast_to_string(field: StructField) -> Column:
    # Adding zero normalizes -0.0 to 0.0; they are equal but would cast to different strings.
    is_float = isinstance(field.dataType, (FloatType, DoubleType))
    return (named(field.name) + 0.0 if is_float else named(field.name)).cast("string")
