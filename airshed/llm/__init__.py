"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns,
regardless of name, are ignored or passed through unchanged by functions that return documents.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
