"""Find the buildings that could host an art exhibition, from city registries and map extracts."""

import sys

from pyspark import cloudpickle

# Pickle Python worker functions by value so that executors do not need this package installed. These functions must
# not reference anything decorated with `functools.cache`, which is still pickled by reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
