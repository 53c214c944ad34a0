"""Vector collections and filtered nearest-neighbour search as Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the NumPy helpers are serialized with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
