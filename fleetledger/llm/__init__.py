"""Text corpus preparation for language model training: filtering, deduplication, decontamination and packing.

Nothing else in the library depends on this package. Its tasks use NumPy, PyArrow, xxhash and tiktoken.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the libraries above, not fleetledger itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
