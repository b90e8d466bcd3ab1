"""DataFrame-to-DataFrame operators over listings and the unique catalog."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
