"""Spark jobs for processing a search engine's crawled documents and click logs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that run inside tasks by value, so this package
# does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
