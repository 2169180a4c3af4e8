"""Generate, maintain and query text embeddings for large tables with Spark."""

import sys

from pyspark import cloudpickle

# Serialize functions by value with each task, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
