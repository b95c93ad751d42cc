"""Find, rank and patrol hotspots of parking violations with Apache Spark."""

import sys

from pyspark import cloudpickle

from kerbscope.settings import Box, Settings, Weights

__all__ = ["Box", "Settings", "Weights"]
__version__ = "0.1.0"

# Pickle the NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
