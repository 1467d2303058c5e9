"""Load, search, summarize and model quarter-hour electricity readings on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
