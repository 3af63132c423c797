"""Statistical models used to compute the answer keys.

Each pass over the data is either a Spark aggregation or a per-key fit on the executors. Only
aggregates whose size is fixed or checked in advance are collected to the driver.
"""
