"""Graph analysis of the route network, implemented as joins and aggregations over its edges."""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
