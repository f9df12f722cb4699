"""Training data preparation for language models: filtering, deduplication, mixing and output.

Each top-level module implements one operator that transforms DataFrames into a DataFrame. `kernels`
contains the array routines called inside tasks, and `common` contains shared Spark utilities.
Nothing else in the library imports this package.
"""

from pyspark import cloudpickle

import streamtally

# Serialize functions by value with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(streamtally)
