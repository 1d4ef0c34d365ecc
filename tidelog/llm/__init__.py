"""Operators for preparing large text corpora: quality, language, duplicates,
personal data, licences, benchmark leaks, page text, shards and packing.

Each operator takes DataFrames and returns DataFrames. Texts are always read
whole; a null text counts as an empty one. Extra columns of an input never
clash with an operator's own: only the named columns are used.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Python workers are shipped by value, so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
