"""Text preparation for language model training: filtering, deduplication, mixing, formatting, archiving and packing.

Nothing else in the library imports this package. See `README.md` in this directory for its operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
