"""Prepare text corpora for training language models: filter, deduplicate, decontaminate, count and pack.

Operators take a DataFrame of documents with a ``text`` column; cross-document operators also need ``doc_id``.
Spark handles partitioning, shuffles and joins. Within a task, NumPy processes batches of about one megabyte.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
