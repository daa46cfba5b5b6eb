"""Text preprocessing for language model training: filtering, deduplication, packing and archiving.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code in these jobs by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
