"""Operators that prepare text corpora for model training; each works on a ``documents`` table."""

from pyspark import cloudpickle

import daybook

# Functions that run in Python workers travel with the job, so executors need no installed copy of this library.
cloudpickle.register_pickle_by_value(daybook)
