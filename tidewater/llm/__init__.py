"""Preparing a text corpus for language-model training: filters, deduplication, mixing, sharding."""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
