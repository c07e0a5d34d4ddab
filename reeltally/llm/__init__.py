"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package."""

import sys

from pyspark import cloudpickle

# Pickle the batch functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
