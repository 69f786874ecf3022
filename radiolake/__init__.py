"""Explore, train on and screen large chest X-ray archives with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions and their helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
