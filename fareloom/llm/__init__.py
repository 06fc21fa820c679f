"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators take a DataFrame with `doc_id` (bigint) and `text` and ignore other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
