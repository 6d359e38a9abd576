"""Broadcast a model to executors that don't have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast ``model``. The caller must bound its size, and the broadcast ``value`` is only usable in tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
