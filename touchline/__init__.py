"""A football results warehouse on PySpark: from raw CSV files to league tables and ratings."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# The few Python functions that run in tasks are pickled by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
