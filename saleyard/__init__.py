"""Sale-ad analytics and price estimation on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so that helpers running in Python workers are serialized with their tasks and
# the package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
