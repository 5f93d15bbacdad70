"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with ``doc_id`` (bigint) and ``text`` columns. Operators read only their documented
columns, so additional columns may have any name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
