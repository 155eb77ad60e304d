"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame and input column names, and returns that DataFrame with result columns
added. A result column replaces an input column of the same name; all other columns pass through.

Documents are ranked by id in ascending order, with nulls last.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
