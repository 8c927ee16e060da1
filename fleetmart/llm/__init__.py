"""Text corpus preparation for LLM training: archiving, filtering, deduplication and mixing.

Each operator is a DataFrame function in its own module, and ``queries`` applies them to a directory
of tables. Spark handles partitioning and shuffling. Each task processes text with NumPy in batches
of about 1 MB, so its memory usage scales with the longest text rather than the partition size.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
