"""The boosted ranker and forest scorer, with model validation and explainability utilities.

Spark partitions, shuffles and aggregates the rows; within each task, NumPy processes a bounded subset of them.
"""

import sys

from pyspark import cloudpickle

from basinrank import settings

# Pickle task functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(settings)
