"""pitchlab: sports analytics on Apache Spark.

Grouped reports on player tables, pass networks from match events, feature
preparation and models with ``pyspark.ml``, an isolation forest for sensor
anomalies (batch and Structured Streaming), and operators that run external
commands over partitions. Every operator is a function from DataFrames to
DataFrames (or to a fitted model), so Catalyst plans the whole job.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on executors (pandas UDFs, grouped maps, partition pipes)
# are shipped by value, so Python workers need not find this package on
# their own path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
