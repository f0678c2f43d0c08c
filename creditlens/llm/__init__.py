"""Operators for preparing language-model training text with Spark.

Each module holds one operator with its own general interface, and next to it the
job that applies the operator to a folder of Parquet tables.  Nothing else in the
library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Task functions travel with the job, so executors need only third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
