"""Text corpus preprocessing for language model training.

Operators take documents with ``doc_id`` and ``text`` columns. Reports contain only their documented
columns, and functions that return documents preserve the input columns, so additional columns may
have any name. Intermediate results are written as tables under ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
