"""Making this package importable inside Python workers."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tasadora

_registered = False


def ship_package(spark: SparkSession) -> None:
    """Pickle this package's functions by value, so workers need no installed copy.

    Only the Arrow step that reads HTML runs Python on the executors; its
    functions and the small HTML reader travel with the task.
    """
    global _registered
    if not _registered:
        cloudpickle.register_pickle_by_value(tasadora)
        _registered = True
