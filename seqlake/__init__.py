"""Spark jobs that turn a raw archive of viral sequences into tables, models and networks."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that executor-side functions are serialized with their tasks. Executors
# then need only NumPy and PyArrow, not an installation of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
