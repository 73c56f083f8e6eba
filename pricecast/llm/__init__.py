"""Operators that prepare text, web pages and vectors for training language models."""

import sys

from pyspark import cloudpickle

# Tasks carry the operators' code with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
