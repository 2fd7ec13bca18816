"""NumPy and Arrow kernels that process batches of rows inside Spark tasks.

This code is pickled by value and shipped with each task, so executors do not need the library
installed.
"""

import pickle
import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def broadcast_model(spark: SparkSession, factory: Callable, *args: object) -> Broadcast:
    """Broadcast a bounded-size model. Each worker calls ``factory(*args)`` once and caches it."""
    # Broadcasts use standard pickle, which omits the code, so serialize with cloudpickle first.
    payload = cloudpickle.dumps(_DeferredCall(factory, args))
    return spark.sparkContext.broadcast(_DeferredCall(pickle.loads, (payload,)))


@dataclass(frozen=True)
class _DeferredCall:
    """A wrapper that unpickles to the result of ``function(*arguments)``."""

    function: Callable
    arguments: tuple

    def __reduce__(self) -> tuple:
        return self.function, self.arguments
