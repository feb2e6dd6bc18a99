"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; the ``run_*`` functions apply one
to the tables of a folder. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Python workers receive this package's functions with each job, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
