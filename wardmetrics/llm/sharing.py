"""Broadcast models and indexes without requiring their classes to be importable on executors."""

import pickle
from functools import cached_property
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class BroadcastObject:
    """An object of bounded size, broadcast once per executor and deserialized once per task."""

    def __init__(self, spark: SparkSession, value: Any) -> None:
        self._packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        """The deserialized object, cached on first access."""
        return pickle.loads(self._packed.value)
