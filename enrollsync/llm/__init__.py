"""Operators that prepare a text corpus for training language models.

They operate on *documents*: rows with an integer ``doc_id`` and a ``text`` column. When an operator *sets* a column,
it overwrites any input column with that name; other input columns may have any name. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
