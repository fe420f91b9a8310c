"""Brand recommendation jobs for an online shop, on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the numeric helpers that run inside tasks by value, so that
# executors need numpy and pyarrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
