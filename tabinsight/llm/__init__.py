"""Operators for preparing text corpora: deduplication, filtering, scoring, mixing,
tokenizing and vector search.

Functions that run inside Python tasks are sent to the executors by value, so a cluster
needs numpy, pyarrow and regex on its workers but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
