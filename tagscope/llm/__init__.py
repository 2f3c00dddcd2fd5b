"""Training-corpus operators: cleaning, deduplicating, searching, mixing and packing text at scale."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors whole, so these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
