"""Operators that turn crawled data into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is treated as empty,
each input row produces one output row, other columns pass through, and output columns replace those of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
