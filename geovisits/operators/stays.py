"""Where people stopped, when they arrived and how long they stayed, from raw position fixes.

A person's fixes, in time order, fall into groups. A fix joins the open group
when it is in the region of the group's first fix, close to that first fix,
and not long after the fix before it; otherwise it opens a new group. A group
that lasts long enough is a stay.

``find_stays`` does this for a whole table. ``StayFinder`` keeps the same
result current while fixes stream in.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from geovisits.functions.geo import coordinate_fault

RADIUS = 0.001
DAY = 86_400_000_000
STAY_SCHEMA = "person_id long, region_id long, arrived timestamp_ntz, left_at timestamp_ntz, fixes long, lat double, lon double"
FIX_COLUMNS = ["person_id", "micros", "region_id", "lat", "lon"]


@dataclass(frozen=True)
class StayRule:
    """``radius`` in degrees; ``max_gap`` between neighbouring fixes and ``min_length`` of a stay in microseconds."""

    radius: float = RADIUS
    max_gap: int = 60 * 60_000_000
    min_length: int = 10 * 60_000_000


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 to a timestamp_ntz, whatever the session's time zone."""
    minutes = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    seconds = F.extract(F.lit("SECOND"), ts)  # a decimal with six places
    return minutes * 60_000_000 + (seconds * 1_000_000).cast("long")


def usable_fixes(fixes: DataFrame) -> DataFrame:
    """The fixes that count for stays, with their time as a number; works on tables and streams."""
    return fixes.where(coordinate_fault(F.col("lat"), F.col("lon")).isNull()).select(
        "person_id", wall_clock_micros(F.col("ts")).alias("micros"), "region_id", "lat", "lon"
    )


def group_stays(fixes: Iterable[tuple], rule: StayRule) -> Iterator[tuple]:
    """The stays among ``(person_id, micros, region_id, lat, lon)`` sorted in that order."""
    first = last = None
    lats: list[float] = []
    lons: list[float] = []

    def closed() -> Iterator[tuple]:
        if first and last[1] - first[1] >= rule.min_length:
            yield first[0], first[2], first[1], last[1], len(lats), math.fsum(lats) / len(lats), math.fsum(lons) / len(lons)

    for fix in fixes:
        if (
            first is None
            or fix[0] != first[0]
            or fix[2] != first[2]
            or fix[1] - last[1] > rule.max_gap
            or math.sqrt((fix[3] - first[3]) ** 2 + (fix[4] - first[4]) ** 2) > rule.radius
        ):
            yield from closed()
            first, lats, lons = fix, [], []
        last = fix
        lats.append(fix[3])
        lons.append(fix[4])
    yield from closed()


def find_stays(fixes: DataFrame, rule: StayRule = StayRule()) -> DataFrame:
    """One row per stay in a table of fixes.

    Fixes with unusable coordinates don't count, and repeated ones count once.
    A person's fixes pass through one task in time order, which holds no more
    than the open group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in FIX_COLUMNS), strict=True))
        held = []
        for stay in group_stays(rows, rule):
            held.append(stay)
            if len(held) == 10_000:
                yield _stay_batch(held)
                held = []
        if held:
            yield _stay_batch(held)

    ordered = usable_fixes(fixes).distinct().repartition("person_id").sortWithinPartitions(*FIX_COLUMNS)
    return ordered.mapInArrow(run, STAY_SCHEMA)


def _stay_batch(stays: list[tuple]) -> pa.RecordBatch:
    names = ["person_id", "region_id", "arrived", "left_at", "fixes", "lat", "lon"]
    types = [pa.int64(), pa.int64(), pa.timestamp("us"), pa.timestamp("us"), pa.int64(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*stays, strict=True), types, strict=True)], names)


class StayFinder(StatefulProcessor):
    """Keeps each person's fixes by day and finds the stays of the days that new fixes touch.

    A late fix can change the stays around it, but nothing beyond the next
    break of more than ``max_gap``. So only its day is read again, and further
    days as long as fixes continue without such a break. For each of these days
    the stays that began on it come out anew, or a single row without
    ``arrived`` if none did; they replace what came out for that day before.
    """

    OUTPUT = f"person_id long, day int, {STAY_SCHEMA.removeprefix('person_id long, ')}"

    def __init__(self, rule: StayRule = StayRule()):
        self.rule = rule

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", "day int", "micros array<long>, region_id array<long>, lat array<double>, lon array<double>")

    def _load(self, day: int) -> list[tuple]:
        return list(zip(*self.days.getValue((day,)), strict=True)) if self.days.containsKey((day,)) else []

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        new: dict[int, set[tuple]] = {}
        for frame in rows:
            for fix in zip(*(frame[c].tolist() for c in FIX_COLUMNS[1:]), strict=True):
                new.setdefault(fix[0] // DAY, set()).add(fix)
        loaded: dict[int, list[tuple]] = {}
        for day, fixes in new.items():
            loaded[day] = sorted(fixes.union(self._load(day)))
            self.days.updateValue((day,), tuple(map(list, zip(*loaded[day], strict=True))))
        for day in sorted(new):
            for step in (-1, 1):
                self._follow(loaded, day, step)
        found: dict[int, list[tuple]] = {day: [] for day in loaded}
        ordered = ((key[0], *fix) for day in sorted(loaded) for fix in loaded[day])
        for stay in group_stays(ordered, self.rule):
            found[stay[2] // DAY].append(stay)
        out = [(key[0], day, *stay[1:]) for day, stays in found.items() for stay in stays or [(None,) * 7]]
        frame = pd.DataFrame(out, columns=["person_id", "day", "region_id", "arrived", "left_at", "fixes", "lat", "lon"])
        for name in ("region_id", "fixes"):
            frame[name] = frame[name].astype("Int64")
        for name in ("arrived", "left_at"):
            frame[name] = pd.to_datetime(frame[name].astype("Int64"), unit="us")
        yield frame

    def _follow(self, loaded: dict[int, list[tuple]], day: int, step: int) -> None:
        """Load the days before or after ``day`` that its fixes lead into without a break."""
        while True:
            edge = loaded[day][0 if step < 0 else -1][0]
            day += step
            if day not in loaded:
                beyond = self._load(day)
                if not beyond or abs(beyond[-1 if step < 0 else 0][0] - edge) > self.rule.max_gap:
                    return
                loaded[day] = beyond
            elif abs(loaded[day][-1 if step < 0 else 0][0] - edge) > self.rule.max_gap:
                return

    def close(self) -> None:
        """Nothing to release; the state belongs to Spark."""
