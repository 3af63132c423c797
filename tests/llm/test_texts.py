"""Test that Arrow batches sent to Python workers are size-limited without truncating texts."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from chalkline.llm.texts import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
)


def test_limits_batch_size_without_truncating_oversized_text(spark):
    def compute_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [pc.binary_length(batch["text"]).to_pylist()]}
            )

    limit_arrow_batch_size(spark)
    sizes = [100_000] * 120 + [2 * BATCH_BYTES, 5]
    sizes_df = spark.range(1).select(F.explode(F.lit(sizes)).alias("n"))
    texts_df = sizes_df.select(F.repeat(F.lit("x"), F.col("n")).alias("text"))
    lengths_by_batch = [
        lengths
        for (lengths,) in texts_df.mapInArrow(
            compute_text_lengths, "lengths array<bigint>"
        ).collect()
    ]
    assert sum(lengths_by_batch, []) == sizes
    assert all(sum(lengths[:-1]) <= BATCH_BYTES for lengths in lengths_by_batch)


def test_preserves_limit_configured_on_session(spark, configure):
    limit_arrow_batch_size(spark)
    configure(BATCH_BYTES_CONFIG_KEY, "12345")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345"
