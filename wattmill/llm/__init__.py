"""Operators that prepare a text corpus for training language models. The rest of the library does not use them.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, every operator
treats null text as empty, accepts null and duplicate ids, returns a result for each duplicate row, returns an
empty result for empty input, and ignores extra columns regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
