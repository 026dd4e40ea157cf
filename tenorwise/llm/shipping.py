"""Caches and broadcasts that work on executors without this package installed."""

import pickle
from collections.abc import Callable, Hashable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class BoundedCache(dict):
    """Memoize ``compute`` for up to ``size`` keys, clearing all entries when full.

    Unlike ``functools.lru_cache``, it is pickled with its function, and arrives in tasks empty.
    """

    def __init__(self, compute: Callable, size: int):
        self._compute, self._size = compute, size

    def __missing__(self, key: Hashable):
        if len(self) >= self._size:
            self.clear()
        self[key] = result = self._compute(key)
        return result

    def __reduce__(self):
        return type(self), (self._compute, self._size)


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a ``value`` of bounded size along with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
