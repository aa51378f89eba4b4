"""Serialization support for running NumPy kernels on executors without this package installed."""

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so its code is shipped with tasks that use it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
