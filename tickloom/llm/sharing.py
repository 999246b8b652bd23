"""Broadcast models to executors that do not have this package installed."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that serializes with cloudpickle and unpickles as the wrapped value.

    Spark broadcasts would otherwise pickle its classes by reference, without their definitions.
    """

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object built from this package's classes. The caller must bound its size."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
