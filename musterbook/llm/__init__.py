"""Operators that prepare a text corpus for training language models. See the README in this directory.

Operators take *documents*: a DataFrame with a `text` column and, where documents are compared, an integer `doc_id`.
Unless it filters, an operator returns one row per input row. Other columns pass through, except that an output column
overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
