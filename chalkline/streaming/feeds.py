"""Read an input table as a Structured Streaming file source."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chalkline.runtime import SHUFFLE_PARTITIONS_CONF, repartition_small_scan
from chalkline.sinks.output import JobOutput
from chalkline.sources.inputs import SCHEMAS, read_input
from chalkline.storage import Location

DEFAULT_DELIVERIES = 3
FILES_PER_BATCH = 10_000
# Small row groups let all cores read a delivery in parallel even if only a few tasks wrote it.
_SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.row.count.limit": 100_000}

BatchSink = Callable[[DataFrame, int], None]


class Feed:
    """A streaming source for one input that arrives as Parquet files in a landing directory.

    Without a ``landing_dir``, the stored input is replayed: it is split into ``deliveries``
    buckets by the numeric ``arrival_order`` column. The buckets are moved to the landing
    directory one at a time, and the query is restarted for each.
    """

    def __init__(
        self,
        out: JobOutput,
        data_dir: str,
        name: str,
        arrival_order: Column,
        landing_dir: str | None = None,
        deliveries: int = DEFAULT_DELIVERIES,
    ):
        self._home = Location(out.spark, out.path("stream"))
        self._landing = (
            Location(out.spark, landing_dir) if landing_dir else self._home / "landing"
        )
        self._waiting = self._home / "waiting"
        self._schema = SCHEMAS[name]
        if landing_dir is None and not self._waiting.exists():
            self._prepare_replay(
                read_input(out.spark, data_dir, name), arrival_order, deliveries
            )

    def rows(self, max_files: int = FILES_PER_BATCH) -> DataFrame:
        """Return a stream with the declared schema, reading up to ``max_files`` per micro-batch."""
        reader = self._home.spark.readStream.schema(self._schema)
        reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(self._landing.uri, recursiveFileLookup=True)

    def run(self, stream_df: DataFrame, sink: BatchSink) -> None:
        """Write new and updated rows of a query on :meth:`rows` to ``sink`` until caught up."""
        spark = self._home.spark
        # Spark disables adaptive query execution in stateful streams. Unioning each batch onto an
        # empty DataFrame from the caller's session restores that session's config for the sink.
        empty_df = spark.createDataFrame([], stream_df.schema).limit(0)
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: sink(empty_df.union(batch_df), batch_id)
            )
            .option("checkpointLocation", (self._home / "checkpoint").uri)
            .trigger(availableNow=True)
        )
        pending_deliveries = self._waiting.names()
        for delivery in pending_deliveries:
            (self._waiting / delivery).move_to(
                self._landing / delivery.replace("=", "-")
            )
            _start(spark, writer).awaitTermination()
        if not pending_deliveries:
            _start(spark, writer).awaitTermination()

    def _prepare_replay(
        self, input_df: DataFrame, arrival_order: Column, deliveries: int
    ) -> None:
        min_arrival, max_arrival = input_df.agg(
            F.min(arrival_order), F.max(arrival_order)
        ).first()
        bucket = F.width_bucket(
            arrival_order, F.lit(min_arrival), F.lit(max_arrival), F.lit(deliveries)
        )
        delivery_id = F.lpad(
            F.least(F.zeroifnull(bucket), F.lit(deliveries)).cast("string"), 6, "0"
        )
        staging_dir = self._home / f"draft-{uuid.uuid4().hex}"
        bucketed_df = repartition_small_scan(input_df).withColumn(
            "delivery", delivery_id
        )
        bucketed_df.write.options(**_SPLITTABLE_PARQUET_OPTIONS).partitionBy(
            "delivery"
        ).parquet(staging_dir.uri)
        if not staging_dir.names():
            input_df.write.parquet((staging_dir / "delivery=empty").uri)
        self._landing.make_folder()
        staging_dir.move_to(self._waiting)


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with one state store per core, unless shuffle partitions are set explicitly.

    Every state store writes files in every micro-batch, and the number of stores is fixed on the
    query's first run.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is not None:
        return writer.start()
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    try:
        return writer.start()
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS_CONF)
