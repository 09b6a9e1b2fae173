"""NumPy kernels that run on executors, always on a bounded batch of data.

These modules are pickled by value and shipped with tasks, so they must not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
