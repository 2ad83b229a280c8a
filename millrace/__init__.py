"""Millrace: event and change-data pipelines, marts, quality checks and context search on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few Arrow UDFs by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
