"""Operators that prepare document tables for training language models.

Every operator takes and returns DataFrames and names its columns by
parameter; ``queries`` applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
