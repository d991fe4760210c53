"""Incremental ingestion of scheduled events from the API listing.

A run takes the listing, keeps the events created strictly after the stored
cursor, replaces each by its detail (one join, not one request per event), lands
them as pages under the run's date and id, and only then stores the new cursor and
a report of the run.
The cursor never moves past an event whose detail is still missing, so such an
event is picked up by a later run instead of being skipped for good.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotmetrics.functions import parse_timestamp
from slotmetrics.operators.silver import posexplode_struct_array
from slotmetrics.session import cut_lineage
from slotmetrics.sources.tables import scan_parquet_if_exists

PAGE_SIZE = 100
RUN_REPORT_DDL = "run_id string, landed bigint, missing_detail bigint, cursor_before timestamp, cursor_after timestamp, pages string"


def listed_events(listing: DataFrame) -> DataFrame:
    """Every listed event with its page, 0-based position and parsed creation time."""
    exploded = posexplode_struct_array(listing.select("page", "collection"), "collection", "pos", "event")
    return exploded.select(
        F.col("page").cast("bigint").alias("page"),
        F.col("pos").cast("int").alias("pos"),
        F.col("event.uri").alias("uri"),
        parse_timestamp(F.col("event.created_at")).alias("listed_created_at"),
    )


def filter_valid_created_at(events: DataFrame, column: str = "listed_created_at") -> DataFrame:
    """Events whose creation time is present and parsed (the parsed column is NULL
    for missing or malformed text)."""
    return events.where(F.col(column).isNotNull())


def filter_after_cursor(events: DataFrame, cursor: dt.datetime | None, column: str = "listed_created_at") -> DataFrame:
    """Events created strictly after the cursor; all of them when there is none."""
    if cursor is None:
        return events
    return events.where(F.col(column) > F.lit(cursor))


def qualifying_events(listed: DataFrame, cursor: dt.datetime | None) -> DataFrame:
    """Events whose listed creation time parses and lies strictly after the cursor."""
    return filter_after_cursor(filter_valid_created_at(listed), cursor)


def as_utc(moment: dt.datetime | None) -> dt.datetime | None:
    """An aware UTC datetime; naive values (as Spark returns them) are local time."""
    if moment is None:
        return None
    return moment.astimezone(dt.timezone.utc)


def utc_extreme(df: DataFrame, found: Column) -> dt.datetime | None:
    """A least or greatest instant of ``df``, read as microseconds so that no local clock matters."""
    micros = df.agg(F.unix_micros(found)).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def detail_availability(details: DataFrame) -> DataFrame:
    """Per uri: whether any detail row has a resource (``_usable``)."""
    return details.where(F.col("uri").isNotNull()).groupBy("uri").agg(
        (F.count("resource") > 0).alias("_usable")
    )


def enrich_with_detail(qualifying: DataFrame, details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split qualifying events into (landed, missing).

    Landed events carry their detail ``resource`` (matched on the exact uri);
    missing ones carry ``reason`` ``absent`` (no detail row) or ``empty`` (only
    NULL resources).
    """
    usable = details.where(F.col("resource").isNotNull()).dropDuplicates(["uri"]).select("uri", "resource")
    landed = qualifying.join(usable, "uri", "inner")
    missing = qualifying.join(usable, "uri", "left_anti")
    known = details.select(F.col("uri").alias("_known")).distinct()
    labelled = missing.join(known, missing["uri"] == F.col("_known"), "left").select(
        "uri",
        "page",
        "pos",
        "listed_created_at",
        F.when(F.col("_known").isNull(), "absent").otherwise("empty").alias("reason"),
    )
    return landed, labelled


def missing_details(listed: DataFrame, details: DataFrame, cursor: dt.datetime | None) -> DataFrame:
    """Qualifying events without a usable detail, one row per listed event."""
    return enrich_with_detail(qualifying_events(listed, cursor), details)[1]


def advance_cursor(landed: DataFrame, missing: DataFrame, cursor: dt.datetime | None) -> dt.datetime | None:
    """The greatest landed creation time before the earliest missing event, or the
    old cursor when nothing qualifies.  Only two scalars reach the Spark driver."""
    first_missing = utc_extreme(missing, F.min("listed_created_at"))
    eligible = landed if first_missing is None else landed.where(F.col("listed_created_at") < F.lit(first_missing))
    newest = utc_extreme(eligible, F.max("listed_created_at"))
    if newest is None:
        return cursor
    return newest if cursor is None else max(newest, cursor)


def nest_event_pages(landed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Regroup landed events into pages of at most 100, in listing order.

    Events keep the page they were listed on; a listed page longer than the page
    size is split.  Each output page is sorted by position.  Rows that differ in the
    columns ``by`` never share a page.
    """
    chunk = F.floor(F.col("pos") / PAGE_SIZE)
    grouped = landed.groupBy(*by, "page", chunk.alias("_chunk")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "resource"))).alias("_items")
    )
    return grouped.select(
        *by,
        "page",
        "_chunk",
        F.transform("_items", lambda item: item["resource"]).alias("collection"),
        F.struct(F.lit(None).cast("string").alias("next_page_token")).alias("pagination"),
        F.size("_items").cast("bigint").alias("event_count"),
    )


def write_event_pages(pages: DataFrame, dst: str, run_id: str, run_date: dt.date) -> str:
    """Write pages under ``dst/ingestion_date=<run date>/run_id=<run id>``."""
    path = f"{dst.rstrip('/')}/ingestion_date={run_date.isoformat()}/run_id={run_id}"
    pages.write.mode("overwrite").json(path)
    return path


def read_cursor(spark: SparkSession, state: str) -> dt.datetime | None:
    """The stored cursor, or None before the first run."""
    stored = scan_parquet_if_exists(spark, state)
    return None if stored is None else utc_extreme(stored, F.max("last_ingested"))


def store_cursor(spark: SparkSession, state: str, cursor: dt.datetime | None) -> None:
    """Add the cursor to the state table.

    Nothing is replaced, so a crash leaves the cursor as it was.  A cursor never moves
    back, so the greatest one stored is the newest.
    """
    spark.createDataFrame([(cursor,)], "last_ingested timestamp").coalesce(1).write.mode("append").parquet(state)


@dataclass
class IngestRun:
    """What one ingestion run did."""

    landed: DataFrame
    cursor_before: dt.datetime | None
    cursor_after: dt.datetime | None
    missing: int
    pages_path: str | None


def run_id_for(run_at: dt.datetime) -> str:
    """Sortable run id: the run time as compact UTC text."""
    return run_at.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def ingest_events_incrementally(
    listing: DataFrame,
    details: DataFrame,
    dst: str,
    state: str,
    run_at: dt.datetime,
    visible_until: dt.datetime | None = None,
    reports: str | None = None,
) -> IngestRun:
    """One ingestion run: land events created after the stored cursor, then store
    the advanced cursor.

    ``visible_until`` limits the listing to events created at or before it (the
    listing as the run would have seen it).  A run with nothing to land writes no
    pages and no cursor.  A run that found any event adds a row to the table
    ``reports``: how many events landed, how many lack their detail, and the cursor.
    """
    spark = listing.sparkSession
    cursor = read_cursor(spark, state)
    listed = listed_events(listing)
    if visible_until is not None:
        listed = listed.where(F.col("listed_created_at") <= F.lit(visible_until))
    landed, missing = enrich_with_detail(qualifying_events(listed, cursor), details)
    landed = cut_lineage(landed)
    missing_count = missing.count()
    new_cursor = advance_cursor(landed, missing, cursor)
    landed_count, path = landed.count(), None
    if landed_count:
        path = write_event_pages(
            nest_event_pages(landed), dst, run_id_for(run_at), run_at.astimezone(dt.timezone.utc).date()
        )
        store_cursor(spark, state, new_cursor)
    if reports and (landed_count or missing_count):
        row = (run_id_for(run_at), landed_count, missing_count, cursor, new_cursor, path)
        spark.createDataFrame([row], RUN_REPORT_DDL).coalesce(1).write.mode("append").parquet(reports)
    return IngestRun(landed, cursor, new_cursor, missing_count, path)


def last_stored_run(spark: SparkSession, runs: str) -> tuple[dt.datetime | None, dt.datetime | None]:
    """When the newest reported run took place, and the cursor it stored."""
    stored = scan_parquet_if_exists(spark, runs)
    if stored is None:
        return None, None
    return utc_extreme(stored, F.max("run_at")), utc_extreme(stored, F.max("cursor_after"))


def run_backfill(
    listing: DataFrame,
    details: DataFrame,
    dst: str,
    first_run: dt.datetime,
    last_run: dt.datetime,
    every: dt.timedelta,
    runs_at_once: int = 552,
) -> None:
    """Catch up with cursor runs at ``first_run``, ``first_run + every``, ... up to ``last_run``.

    Run t sees the events listed as created at or before t and starts from the cursor that the run
    before it stored.  Runs are worked off in stretches of ``runs_at_once``.  A stretch reads the
    cursor from the last run reported in ``dst/runs``, lands its pages, and reports its runs last.
    So a backfill that was stopped goes on after the last reported run, by calling this again.
    """
    spark = listing.sparkSession
    listed = cut_lineage(filter_valid_created_at(listed_events(listing)))
    while True:
        done, cursor = last_stored_run(spark, f"{dst}/runs")
        start = first_run if done is None else done + every
        left = (last_run - start) // every + 1
        if left < 1:
            return
        _land_runs(listed, details, dst, cursor, start, min(left, runs_at_once), every)


def _land_runs(
    listed: DataFrame, details: DataFrame, dst: str, cursor: dt.datetime | None, start: dt.datetime, runs: int, every: dt.timedelta
) -> None:
    """Land what ``runs`` runs from ``start`` on find after ``cursor``, then report each run.

    Details do not change while a stretch is worked off, so all its runs share one join.  Let m be
    the creation time of the first event without detail.  Events created before m land once, in the
    first run that sees them, and the cursor follows them.  It stays short of m for good, so all
    later events land again in every run.  Those repeats are equal: they are counted, and the event
    is written once, with the first of these runs.
    """
    spark = listed.sparkSession
    step, start_us = every // dt.timedelta(microseconds=1), round(start.timestamp() * 1_000_000)
    seen = qualifying_events(listed, cursor).where(F.col("listed_created_at") <= F.lit(start + (runs - 1) * every))
    late = F.unix_micros("listed_created_at") - start_us
    number = F.when(late > 0, F.expr(f"({step - 1} + unix_micros(listed_created_at) - {start_us}) div {step}")).otherwise(0)
    found = seen.join(detail_availability(details), "uri", "left").select(
        *seen.columns, number.alias("run"), F.coalesce("_usable", F.lit(False)).alias("lands")
    )
    found = cut_lineage(found)
    first_missing = utc_extreme(found.where("not lands"), F.min("listed_created_at"))
    passed = F.lit(True) if first_missing is None else F.col("listed_created_at") < F.lit(first_missing)
    run_at = F.timestamp_micros(F.lit(start_us) + F.col("run") * step)

    landed = found.where("lands").select("page", "pos", "uri", "run", run_at.alias("first_run_at"), F.when(passed, 1).otherwise(runs - F.col("run")).cast("bigint").alias("times_landed"))
    _write_pages_of_runs(landed, details, f"{dst}/pages")
    landed.drop("run").write.mode("overwrite").parquet(f"{dst}/landings/from_run={run_id_for(start)}")

    counts = found.groupBy("run").agg(
        F.count("*").alias("found"),
        F.count_if("lands").alias("lands"),
        F.count_if(passed).alias("passed"),
        F.max(F.when(passed, F.col("listed_created_at"))).alias("newest"),
        F.min(F.when(~F.col("lands"), F.col("listed_created_at"))).alias("missing_at"),
    )
    by_run = Window.orderBy("run")
    upto, earlier = by_run.rowsBetween(Window.unboundedPreceding, 0), by_run.rowsBetween(Window.unboundedPreceding, -1)
    behind = F.coalesce(F.sum("passed").over(earlier), F.lit(0))
    total = lambda name: F.coalesce(F.sum(name).over(upto), F.lit(0)) - behind
    report = spark.range(runs).withColumnRenamed("id", "run").join(counts, "run", "left").select(
        run_at.alias("run_at"),
        F.coalesce(F.max("newest").over(earlier), F.lit(cursor).cast("timestamp")).alias("cursor_before"),
        total("found").alias("qualifying"),
        total("lands").alias("landed"),
        (total("found") - total("lands")).alias("missing"),
        F.min("missing_at").over(upto).alias("oldest_missing_at"),
        F.coalesce(F.max("newest").over(upto), F.lit(cursor).cast("timestamp")).alias("cursor_after"),
    )
    report.coalesce(1).write.mode("append").parquet(f"{dst}/runs")


def _write_pages_of_runs(landed: DataFrame, details: DataFrame, dst: str) -> None:
    """As :func:`write_event_pages`, for many runs at once; replaces what the same runs left before."""
    usable = details.where(F.col("resource").isNotNull()).dropDuplicates(["uri"]).select("uri", "resource")
    run = [F.to_date("first_run_at").alias("ingestion_date"), F.date_format("first_run_at", "yyyyMMdd'T'HHmmss'Z'").alias("run_id")]
    pages = nest_event_pages(landed.select("page", "pos", "uri", *run).join(usable, "uri"), ["ingestion_date", "run_id"])
    pages.hint("rebalance", "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingestion_date", "run_id").json(dst)


def backfill_landings(spark: SparkSession, dst: str) -> DataFrame:
    """What the runs reported in ``dst`` landed: each listed event's first run and number of runs."""
    stored = spark.read.parquet(f"{dst}/landings")
    return stored.groupBy("page", "pos", "uri").agg(F.min("first_run_at").alias("first_run_at"), F.sum("times_landed").alias("times_landed"))
