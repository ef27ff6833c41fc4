"""Operators that turn a raw corpus into training data for language models.

Each module implements one operator, which takes DataFrames and column names. ``queries`` applies them to a
directory of corpus tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors need only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
