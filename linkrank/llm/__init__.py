"""Operators that turn a raw text corpus into training data for language models.

Operators take and return DataFrames. Each reads only the columns listed in its docstring, so extra input
columns cannot cause name collisions. Where supported, ``carry`` lists the input columns to pass through.
"""

import sys

from pyspark import cloudpickle

# Serialize the NumPy code with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
