"""Unsupervised anomaly detection for network-connection records on Apache Spark.

Records are encoded as vectors and clustered with k-means. A record's score is its squared distance to the nearest
center, and it is an anomaly when that score is strictly above a threshold calibrated on training traffic.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
