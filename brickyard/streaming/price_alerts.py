"""Price drops as keyed state: every link's valued prices in version order, kept across micro-batches.

State is a map from day to that day's versions, so a message touches its own day
and at most one day on either side, however long the link's history. A late
message takes its place in the order. It can start or end a drop of the message
behind it, which is then told again; the last word on a message counts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

DAY = 86_400_000_000
DAY_STATE = "at ARRAY<BIGINT>, partition ARRAY<INT>, offset ARRAY<BIGINT>, value ARRAY<BIGINT>"
CHANGES = "link STRING, partition INT, offset BIGINT, at BIGINT, old_price BIGINT, new_price BIGINT"

# (microseconds, partition, offset, value)
Version = tuple[int, int, int, int]


class PriceDrops(StatefulProcessor):
    """Takes ``link, at, partition, offset, value``; gives each drop, and a NULL ``old_price`` where one has ended."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getMapState("days", "day BIGINT", DAY_STATE)

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = sorted(k[0] for k in self.state.keys())
        days: dict[int, list[Version]] = {}

        def versions(day: int) -> list[Version]:
            if day not in days:
                stored = self.state.getValue((day,)) if self.state.containsKey((day,)) else None
                days[day] = list(zip(*stored)) if stored else []
            return days[day]

        old, new = set(), set()
        for batch in rows:
            columns = (batch[c].tolist() for c in ("at", "partition", "offset", "value"))
            for version in zip(*columns):
                day = version[0] // DAY
                of_day = versions(day)
                place = bisect_left(of_day, version[:3], key=lambda v: v[:3])
                if place < len(of_day) and of_day[place][:3] == version[:3]:
                    continue
                of_day.insert(place, version)
                new.add(version)
                if (at := bisect_left(known, day)) == len(known) or known[at] != day:
                    known.insert(at, day)
                following = self._beside(known, versions, version, 1)
                if following and following not in new:
                    old.add(following)
        for day in {v[0] // DAY for v in new}:
            self.state.updateValue((day,), tuple(map(list, zip(*days[day]))))
        told = []
        for version in sorted(old | new):
            before = self._beside(known, versions, version, -1)
            fell = before is not None and version[3] < before[3]
            if fell or version in old:
                told.append((key[0], version[1], version[2], version[0], before[3] if fell else None, version[3]))
        frame = pd.DataFrame(told, columns=["link", "partition", "offset", "at", "old_price", "new_price"])
        yield frame.astype({"partition": "int32", "offset": "int64", "at": "int64", "old_price": "Int64", "new_price": "int64"})

    @staticmethod
    def _beside(known: list[int], versions, version: Version, step: int) -> Version | None:
        """The version before (``step`` -1) or behind (1) another, be it on another day."""
        day = version[0] // DAY
        of_day = versions(day)
        place = bisect_left(of_day, version) + step
        if 0 <= place < len(of_day):
            return of_day[place]
        at = bisect_left(known, day) + step
        return versions(known[at])[0 if step > 0 else -1] if 0 <= at < len(known) else None
