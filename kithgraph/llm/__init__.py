"""Preparing text corpora for model training: filtering, deduplicating, tokenizing, packing and sharding.

Documents are rows with an integer `doc_id` and a `text` column. Row-wise operators return their
input with columns added, replacing any existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
