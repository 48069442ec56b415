"""Preparation of text for language-model training: cleaning, deduplication, mixing, search, archives and packing."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
