"""Prepare text corpora for training language models: clean, deduplicate, score, mix and pack.

The operators take and return DataFrames. ``queries`` applies each of them to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
