"""Operators that turn raw documents and web pages into training data.

Each module holds one operator and the query that runs it over whole tables.
Operators take and return DataFrames; working columns never clash with the
caller's, and an input column that has the name of a result column is replaced.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
