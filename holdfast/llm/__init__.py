"""Prepare text corpora and conversations for training language models.

Operators take documents as a DataFrame with `doc_id` and `text`. Nothing else in the library
imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
