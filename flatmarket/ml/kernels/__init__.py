"""NumPy kernels that run inside Spark tasks on a bounded amount of data.

These modules import nothing else from the library and are pickled by value with each task, so the
library does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
