"""One input, several sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def multicast(df: DataFrame, sinks: Sequence[Callable[[DataFrame], None]]) -> None:
    """Write ``df`` to every sink, computing it once: it is persisted (memory, spilling
    to disk) for the duration of the writes and released afterwards. Lost cached
    blocks are recomputed from the plan, so an executor loss costs time, not rows."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for sink in sinks:
            sink(cached)
    finally:
        cached.unpersist()
