"""Preparation of large text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions for Python tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
