"""Churn and retention analytics for subscription businesses, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy routines that run in tasks work without installing the package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
