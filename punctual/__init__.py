"""Transit punctuality analytics on Spark: build delay maps from schedule feeds, stop visits and weather."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle array kernels by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
