"""Colleagues who stand in for meetings outside their hosts' working hours."""

from __future__ import annotations

import heapq
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotmetrics.operators.intervals import DAY_US, HOUR_US, floor_to, organizer_open_slots
from slotmetrics.session import cut_lineage

POOL_ROWS = 200_000


def _in_micros(intervals: DataFrame, start: str, end: str) -> DataFrame:
    return intervals.withColumns({"s": F.unix_micros(start), "e": F.unix_micros(end)}).drop(start, end)


def meetings_needing_cover(meetings: DataFrame, shifts: DataFrame) -> DataFrame:
    """``meetings`` of which a host has shifts, but no host's shifts together contain the whole meeting.

    ``meetings`` has one row per event_id, with start_time, end_time and ``hosts``, an array of
    emails.  Meetings without a positive length are left out.  Working time is matched day by day,
    so a host with very many meetings does not fill one task.
    """
    meetings = meetings.where("end_time > start_time")
    nobody_busy = meetings.where("false").select(F.lit("").alias("organizer_email"), "start_time", "end_time")
    working = organizer_open_slots(shifts, nobody_busy, 0).withColumnRenamed("organizer_email", "host")
    last_day = floor_to(F.unix_micros("slot_end") - 1, DAY_US)
    by_day = working.withColumn("day", F.explode(F.sequence(floor_to(F.unix_micros("slot_start"), DAY_US), last_day, F.lit(DAY_US))))
    hosted = meetings.select("event_id", "start_time", "end_time", F.explode("hosts").alias("host"))
    hosted = hosted.withColumn("day", floor_to(F.unix_micros("start_time"), DAY_US))
    contained = hosted.join(by_day, ["host", "day"]).where("slot_start <= start_time and end_time <= slot_end")
    days = hosted.select("host", "day").distinct().join(working.select("host").distinct(), "host", "left_semi")
    employed = hosted.join(days, ["host", "day"], "left_semi")
    needing = employed.select("event_id").distinct().join(contained.select("event_id"), "event_id", "left_anti")
    return meetings.join(needing, "event_id", "left_semi")


def inside_any(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """The rows of ``inner`` that lie within a single interval of ``outer``, both from ``s`` to ``e``.

    That is so if, of the intervals that start no later, the one that ends last ends late enough.
    Its end is carried along over the starts within each hour, and over the hours of the calendar.
    """
    ends = outer.groupBy("s").agg(F.max("e").alias("until"))
    starts = inner.select("s").distinct().join(ends, "s", "full").withColumn("hour", floor_to(F.col("s"), HOUR_US))
    earlier = F.max("until").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = starts.groupBy("hour").agg(F.max("until").alias("until")).select("hour", earlier.alias("earlier"))
    so_far = F.max("until").over(Window.partitionBy("hour").orderBy("s"))
    latest = starts.join(hours, "hour").select("s", F.greatest("earlier", so_far).alias("latest"))
    return inner.join(latest, "s").where("e <= latest").select(inner.columns)


def _backwards(intervals: DataFrame) -> DataFrame:
    return intervals.withColumns({"s": -F.col("s"), "e": -F.col("e")})


def _share_out(meetings: pa.Table, slots: pa.Table) -> pa.Table:
    """Give each meeting, in order of start, the slot free by then that stays open longest."""
    columns = lambda table, *names: zip(*(table[name].to_pylist() for name in names))
    later = [(s, -e, who) for s, e, who in columns(slots, "s", "e", "organizer_email")]
    heapq.heapify(later)
    free, covers = [], []
    for start, end, event in sorted(columns(meetings, "s", "e", "event_id")):
        while later and later[0][0] <= start:
            heapq.heappush(free, heapq.heappop(later)[1:])
        if free and -free[0][0] >= end:
            slot_end, who = heapq.heappop(free)
            heapq.heappush(later, (end, slot_end, who))
            covers.append((event, who, start, end))
    columns = zip(*covers) if covers else ((), (), (), ())
    types = (pa.string(), pa.string(), pa.int64(), pa.int64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["event_id", "cover_email", "s", "e"])


def assign_cover(meetings: DataFrame, shifts: DataFrame, busy: DataFrame, pool_rows: int = POOL_ROWS) -> DataFrame:
    """``event_id``, ``cover_email``: someone open for each whole meeting, nobody for two at once.

    ``shifts`` and ``busy`` are working hours and meetings as for :func:`organizer_open_slots`.  A
    meeting has no row only if everyone open for all of it covers another that overlaps it.

    Meetings and open slots are dealt to pools of about ``pool_rows`` rows, each shared out by
    itself.  What a pool leaves over is dealt anew, among the slots that are still open and long
    enough for some meeting, until no meeting fits a slot any more.  One pool needs one turn.
    """
    spark = meetings.sparkSession
    left = cut_lineage(_in_micros(meetings.select("event_id", "start_time", "end_time"), "start_time", "end_time"))
    covers = spark.createDataFrame([], "event_id string, cover_email string, s long, e long")
    pools, turn = 2, 0
    while pools > 1:
        taken = covers.select(F.col("cover_email").alias("organizer_email"), F.timestamp_micros("s").alias("start_time"), F.timestamp_micros("e").alias("end_time"))
        slots = _in_micros(organizer_open_slots(shifts, busy.unionByName(taken), 0), "slot_start", "slot_end")
        slots = cut_lineage(_backwards(inside_any(_backwards(slots), _backwards(left))))
        left = cut_lineage(inside_any(left, slots))
        pools = ceil(max(left.count(), slots.count()) / pool_rows)
        deal = lambda rows, *key: rows.withColumn("pool", F.pmod(F.xxhash64(*key, F.lit(turn)), F.lit(max(1, pools)))).groupBy("pool")
        new = deal(left, "event_id").cogroup(deal(slots, "organizer_email", "s")).applyInArrow(_share_out, covers.schema)
        covers = cut_lineage(covers.unionByName(new))
        left = left.join(covers, "event_id", "left_anti")
        turn += 1
    return covers.select("event_id", "cover_email")
