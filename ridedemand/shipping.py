"""Ship task-side Python functions with the job.

Pandas UDFs and ``mapInPandas`` functions are pickled by value, so executors
run them even where this package is not installed (for example when a job is
started from a source checkout).
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value instead of by import path."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
