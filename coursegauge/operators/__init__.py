"""Storage-agnostic DataFrame transformations."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
