"""Text corpus preprocessing for language model training.

Operators accept any DataFrame along with the names of its id and text columns, and follow these conventions:

* Null text is treated as an empty string, and texts are never truncated.
* Words are delimited by ASCII whitespace, unless an operator documents otherwise.
* Unique ids are recommended but not required. Documents are ordered by id, nulls last, with ties broken
  by text hash. Rows with the same id and text are treated as one document and get the same result,
  unless an operator documents otherwise.
* Other columns pass through unchanged regardless of their names, except that an output column
  overwrites an input column of the same name.
* Empty input returns an empty result with the usual schema.
* Intermediate tables are written to ``spark.checkpoint.dir``, so an executor failure only requires
  retrying its running tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
