"""Trade-feed analytics on Apache Spark: ingest, window aggregates, spike alerts and daily reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
