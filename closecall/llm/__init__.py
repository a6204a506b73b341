"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this subpackage. Its task functions are pickled by value, so
executors need NumPy, PyArrow, xxhash and tokenizers installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
