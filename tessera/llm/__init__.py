"""Preparation of text corpora for training language models.

Each module holds one operator on document or page tables and the query that
applies it to a folder of input tables.  Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, which need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
