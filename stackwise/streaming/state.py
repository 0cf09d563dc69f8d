"""Per-key state of the streams that Spark's aggregates cannot express."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

SILENCE_SCHEMA = "el string, plant string, gap_start long, gap_end long"


class Silences(StatefulProcessor):
    """Gaps of more than ``gap`` microseconds between neighbouring message times of a device.

    State is the list of spans in which the device spoke without such a gap. A
    gap is final, and given out, once the watermark has passed the message that
    ends it: no message can arrive any more that falls inside. Times are microseconds.
    """

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.spans = handle.getValueState("spans", "starts array<long>, ends array<long>, plant string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        spans, plant = self._load()
        for batch in rows:
            plant = max(filter(None, [plant, *batch["plant"].dropna()]), default=None)
            spans += [(t, t) for t in batch["time"].drop_duplicates()]
        merged: list[tuple[int, int]] = []
        for start, end in sorted(spans):
            if merged and start - merged[-1][1] <= self.gap:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return self._settled(key, merged, plant, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._settled(key, *self._load(), timerValues)

    def close(self) -> None:
        pass

    def _load(self) -> tuple[list[tuple[int, int]], str | None]:
        if not self.spans.exists():
            return [], None
        starts, ends, plant = self.spans.get()
        return list(zip(starts, ends)), plant

    def _settled(self, key, spans: list[tuple[int, int]], plant: str | None, timerValues) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        final = 0
        while final + 1 < len(spans) and spans[final + 1][0] < watermark:
            final += 1
        gaps = [(key[0], plant, spans[i][1], spans[i + 1][0]) for i in range(final)]
        spans = spans[final:]
        self.spans.update(([int(s) for s, _ in spans], [int(e) for _, e in spans], plant))
        if len(spans) > 1:
            self.handle.registerTimer(int(spans[1][0]) // 1000 + 1)
        if gaps:
            yield pd.DataFrame(gaps, columns=["el", "plant", "gap_start", "gap_end"])


FAULT_SCHEMA = "el string, fault string, active boolean, since long"


class FaultSwitch(StatefulProcessor):
    """Whether a fault is on, and since when, from on and off commands; gives out changes only.

    The commands of a micro-batch are taken in time order, at equal times those
    that switch on first. A command that repeats the current state changes nothing.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", "active boolean, since long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before = tuple(self.state.get()) if self.state.exists() else (False, None)
        active, since = before
        commands = pd.concat(list(rows)).sort_values(["time", "active"], ascending=[True, False])
        for time, on in zip(commands["time"], commands["active"]):
            if bool(on) != active:
                active, since = bool(on), int(time) if on else None
        if (active, since) != before:
            self.state.update((active, since))
            yield pd.DataFrame({"el": [key[0]], "fault": [key[1]], "active": [active], "since": pd.array([since], "Int64")})

    def close(self) -> None:
        pass
