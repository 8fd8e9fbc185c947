"""Stream-to-table lookups with a bounded-staleness cache.

Each micro-batch of facts is joined with the dimension's current rows.  The
dimension is read from its source (a database table over JDBC, or files) and
kept for ``ttl_seconds``, in memory and beyond that on disk; after that it is
re-read, with up to ``retries`` attempts.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame


class CachedDimension:
    def __init__(self, load: Callable[[], DataFrame], *, ttl_seconds: float = 60.0, retries: int = 10, backoff_s: float = 0.5, clock: Callable[[], float] = time.monotonic):
        self._load = load
        self.ttl_seconds = ttl_seconds
        self.retries = retries
        self.backoff_s = backoff_s
        self._clock = clock
        self._cached: DataFrame | None = None
        self._loaded_at = float("-inf")
        self.loads = 0

    def _read(self) -> DataFrame:
        for attempt in range(self.retries + 1):
            try:
                df = self._load()
                self.loads += 1
                return df
            except Exception:
                if attempt == self.retries:
                    raise
                time.sleep(self.backoff_s * (2**attempt))
        raise RuntimeError("unreachable")

    def current(self) -> DataFrame:
        """The dimension, at most ``ttl_seconds`` stale."""
        now = self._clock()
        if self._cached is not None and now - self._loaded_at < self.ttl_seconds:
            return self._cached
        if self._cached is not None:
            self._cached.unpersist()
            self._cached = None
        self._cached = self._read().persist(StorageLevel.MEMORY_AND_DISK)
        self._loaded_at = now
        return self._cached
