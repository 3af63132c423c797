"""Batch jobs, organized by dataset.

Functions decorated with ``@job`` read their inputs from a data directory; the others take
DataFrames, for use in notebooks and other jobs. Each ``sql`` module provides DuckDB reference
queries for its sibling modules, and the tests compare the results of the two implementations.
"""

# Default number of students to generate samples for.
CLASS_SIZE = 200
