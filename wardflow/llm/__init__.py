"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle functions by value so they ship with tasks: executors need NumPy, pandas and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
