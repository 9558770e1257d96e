"""Serialisation support for running Python helpers on executors without installing this package."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so its code ships with the tasks that use it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
