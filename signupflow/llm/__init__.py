"""Preparation of text corpora for model training: scoring, deduplication, decontamination, mixing, sharding."""

import sys

from pyspark import cloudpickle

# Task functions travel with their code, so executors need only numpy, pyarrow, regex and xxhash.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
