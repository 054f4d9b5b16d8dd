"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, null text is
treated as empty, null and duplicate ids are allowed, each input row produces one output row, other
columns pass through, and result columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
