"""Default-risk scoring of companies on Spark: features, validation, models and explanations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so the few NumPy helpers that run inside tasks are serialized with
# the task, and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
