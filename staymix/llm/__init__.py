"""Operators that prepare text for language model training. The rest of the library doesn't depend on them.

Operators select only the columns they need, which avoids name collisions with other input columns. Operators that
filter or upsample documents preserve the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need numpy and PyArrow but don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
