"""Reading and writing: declared schemas, CSV, databases and tables that take updates."""

import sys

from pyspark import cloudpickle

# The few Arrow helpers travel inside their tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
