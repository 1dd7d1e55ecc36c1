"""Preparation of text corpora for training language models.

Operators take DataFrames and return DataFrames; ``queries`` holds ready-to-run
jobs over a folder of tables. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need no copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
