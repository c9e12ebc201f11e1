"""Operators that prepare text corpora for language-model training.

Each module holds one operator. It takes DataFrames and returns a DataFrame,
and beside it stands a job of ``(spark, folder)`` that applies the operator to
the tables of a folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
