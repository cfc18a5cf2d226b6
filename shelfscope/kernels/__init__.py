"""Matrix kernels for bounded-size tiles, run on Arrow batches inside Spark tasks.

Spark partitions the work into tiles, distributes them and merges the results. These functions only
do the per-tile arithmetic, which in Spark SQL would require one row per product.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
