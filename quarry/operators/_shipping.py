"""Make Python code that runs inside Spark tasks independent of the package being installed on
executors: the modules named here are pickled by value with the task closures."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
