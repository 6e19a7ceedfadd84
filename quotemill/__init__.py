"""Quotemill: a daily stock-market warehouse on PySpark, from API responses to tested data marts."""

import logging
import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())

# Serialize the few functions that run in Python workers by value, so this package does not need
# to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
