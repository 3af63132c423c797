"""Structured Streaming jobs that incrementally update result tables as files arrive.

Given a ``landing_dir``, a job ingests the new Parquet files there and stops; run it on a schedule
with the same ``out_dir``. Without one, it replays the stored input to backfill the result table.
No job sets a watermark, because late-arriving reports must always be counted.
"""
