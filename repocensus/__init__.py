"""Spark jobs that index source repositories from their file listings and mine analyzer logs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value, so the package does not have to be installed on
# the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
