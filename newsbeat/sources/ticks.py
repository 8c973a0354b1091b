"""A stream of timer ticks that resumes where it stopped.

Offsets are tick numbers, counted in intervals since 1970, so the time alone decides which
ticks exist: a restarted stream repeats none, and two streams with one interval agree on them.

    spark.dataSource.register(TickSource)
    ticks = spark.readStream.format("ticks").option("seconds", 10).load()
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

UTC = dt.timezone.utc


class TickRange(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class TickReader(DataSourceStreamReader):
    def __init__(self, seconds: float, first: int | None):
        self.seconds, self.first = seconds, first

    def _now(self) -> int:
        return int(time.time() // self.seconds)

    def initialOffset(self) -> dict:
        return {"tick": self._now() if self.first is None else self.first}

    def latestOffset(self) -> dict:
        return {"tick": self._now()}

    def partitions(self, start: dict, end: dict) -> list[TickRange]:
        return [TickRange(start["tick"], end["tick"])]

    def read(self, partition: TickRange) -> Iterator[tuple[int, dt.datetime]]:
        for tick in range(partition.start + 1, partition.end + 1):
            yield tick, dt.datetime.fromtimestamp(tick * self.seconds, UTC)


class TickSource(DataSource):
    """Option ``seconds`` is the interval (default 10); ``after`` is the last tick to leave out (default: the present one)."""

    @classmethod
    def name(cls) -> str:
        return "ticks"

    def schema(self) -> str:
        return "tick_id long, ticked_at timestamp"

    def streamReader(self, schema) -> TickReader:
        after = self.options.get("after")
        return TickReader(float(self.options.get("seconds", 10)), None if after is None else int(after))
