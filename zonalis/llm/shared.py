"""Broadcast this package's objects to executors that do not have it installed."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class LazyBroadcast:
    """A broadcast value that each worker creates once with ``build()`` and reuses across tasks.

    A regular broadcast pickles classes by reference. This uses cloudpickle to serialise their code
    as well, as Spark does for task closures.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], Any]) -> None:
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    @property
    def value(self) -> Any:
        """Return this process's cached instance, building it on first access."""
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["build"])()
            del cache["build"]
        return cache["value"]

    def unpersist(self) -> None:
        """Delete the cached copies on the executors."""
        self._slot.unpersist()
