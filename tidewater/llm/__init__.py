"""Operators that turn crawled text into training data: cleaning, deduplication, mixing and token files."""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions by value, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
