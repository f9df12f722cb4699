"""Broadcast this package's objects to executors that do not have it installed."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition.

    A Python worker caches the object for as long as consecutive tasks use it.
    """
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles to the wrapped value. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
