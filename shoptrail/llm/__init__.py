"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with a ``text`` column, plus an integer
``doc_id`` if it compares documents. Other columns are passed through, and output columns overwrite
input columns of the same name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
