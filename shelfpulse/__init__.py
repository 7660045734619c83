"""Search exposure rankings and metric anomaly monitoring on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
