"""Kernels that run inside Spark tasks, each on a bounded batch or group of rows.

These modules import nothing else from the library and are pickled by value, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
