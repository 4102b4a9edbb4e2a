"""Prepare text corpora for training language models: extract, filter, deduplicate and tokenize.

Operators take DataFrames and return them with result columns added. They preserve every input row
and column, except that a result column overwrites an input column of the same name. Rows with the
same id and text are treated as one document and get the same result.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
