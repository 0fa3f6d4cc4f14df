"""Operators that prepare a text corpus for training a language model.

They take a DataFrame with ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and Arrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
