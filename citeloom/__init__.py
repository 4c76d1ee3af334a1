"""Loading, linking and analysing scholarly graphs with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the numpy helpers used in tasks are serialised with the task closure and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
