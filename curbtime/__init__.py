"""Taxi trip analytics on Spark: cleaning, profiling, features, duration models and scoring."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialise the few helpers that run in Python workers with their task, so this package does not
# have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
