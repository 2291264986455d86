"""LLM training data preparation: filtering, deduplication, mixing and tokenization.

Each module provides one DataFrame operator, and `queries` applies them to a folder of tables.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
