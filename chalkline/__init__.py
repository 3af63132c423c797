"""Chalkline uses Spark to turn raw public data into clean datasets for a statistics class."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that executors can run the few task-side helpers without installing Chalkline.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
