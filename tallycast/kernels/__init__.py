"""Small NumPy kernels that run inside Spark tasks, always on a bounded subset of the data.

These modules are pickled by value with each task, so executors need numpy, pandas and pyarrow but
not this library. They must not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
