"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, ``docs`` is a DataFrame with ``doc_id`` (long) and ``text`` columns.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
