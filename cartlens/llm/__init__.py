"""Text preparation for language-model training: deduplication, filtering, scoring, mixing, archives and chat formats.

The operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, an operator preserves all input rows and columns, and an output column replaces any input column of the
same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
