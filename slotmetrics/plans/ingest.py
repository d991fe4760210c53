"""Ingestion jobs: cursor runs over the event listing, backfills, webhook landing.

Each job writes into a fresh folder under the session's shared folder unless an
output folder is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmetrics.operators import ingestion
from slotmetrics.operators.silver import flatten_invitee_events
from slotmetrics.plans.inputs import _instant_sql
from slotmetrics.session import ensure_utc, fresh_dir
from slotmetrics.sources.landing import classify_webhook_requests, land_webhooks, scan_landed_webhooks
from slotmetrics.sources.tables import read_table

UTC = dt.timezone.utc

# The cursor and run time of the incremental run.
CURSOR = dt.datetime(2025, 6, 1, tzinfo=UTC)
RUN_AT = dt.datetime(2025, 9, 1, tzinfo=UTC)

# The backfill schedule: a run every four hours over the period.
BACKFILL_FIRST_RUN = dt.datetime(2025, 3, 1, 4, tzinfo=UTC)
BACKFILL_LAST_RUN = dt.datetime(2025, 9, 1, tzinfo=UTC)
BACKFILL_EVERY = dt.timedelta(hours=4)


def event_cursor_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land events created after the cursor, each replaced by its detail, and
    advance the cursor no further than the earliest event still lacking detail.

    The run's report, with the number of events lacking detail, is stored beside them."""
    ensure_utc(spark)
    out = out or fresh_dir(spark, "event_cursor_ingest")
    state = f"{out}/state"
    ingestion.store_cursor(spark, state, CURSOR)
    run = ingestion.ingest_events_incrementally(
        read_table(spark, root, "event_listing"),
        read_table(spark, root, "event_details"),
        f"{out}/pages",
        state,
        RUN_AT,
        reports=f"{out}/runs",
    )
    return run.landed.select(
        "uri", "page", "pos", "listed_created_at", F.col("resource.status").alias("status")
    )


def missing_event_details(spark: SparkSession, root: str) -> DataFrame:
    """Listed events after the cursor whose detail is absent or empty."""
    ensure_utc(spark)
    listed = ingestion.listed_events(read_table(spark, root, "event_listing"))
    return ingestion.missing_details(listed, read_table(spark, root, "event_details"), CURSOR)


def _backfill(spark: SparkSession, root: str, out: str) -> None:
    ensure_utc(spark)
    listing, details = read_table(spark, root, "event_listing"), read_table(spark, root, "event_details")
    ingestion.run_backfill(listing, details, out, BACKFILL_FIRST_RUN, BACKFILL_LAST_RUN, BACKFILL_EVERY)


def event_backfill_runs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What four-hourly cursor runs over the period land, and how often.

    With the folder ``out`` of a backfill that was stopped, only the runs still due are made."""
    out = out or fresh_dir(spark, "event_backfill_runs")
    _backfill(spark, root, out)
    final = ingestion.last_stored_run(spark, f"{out}/runs")[1]
    return ingestion.backfill_landings(spark, out).withColumn("final_cursor", F.lit(final).cast("timestamp"))


def ingestion_run_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each of these runs found, landed and missed, and how far it moved the cursor."""
    out = out or fresh_dir(spark, "ingestion_run_report")
    _backfill(spark, root, out)
    return spark.read.parquet(f"{out}/runs")


def webhook_request_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer each logged request and land every accepted body once by UTC day."""
    ensure_utc(spark)
    out = out or fresh_dir(spark, "webhook_request_landing")
    classified = classify_webhook_requests(read_table(spark, root, "webhook_requests"))
    classified.write.mode("overwrite").parquet(f"{out}/requests")
    answered = spark.read.parquet(f"{out}/requests")
    land_webhooks(answered, f"{out}/landed")
    return answered.select(
        "request_id", "received_at", "method", "outcome", "status_code", "landed", "ingestion_date"
    )


def webhook_log_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recover invitee events from the request log, to fill gaps in the landed feed.

    Every accepted body is landed whole, then read back and parsed. A body that is no object
    stays as a row without fields."""
    ensure_utc(spark)
    out = out or fresh_dir(spark, "webhook_log_replay")
    land_webhooks(classify_webhook_requests(read_table(spark, root, "webhook_requests")), f"{out}/landed")
    kept = ["request_id", "body"]
    events = flatten_invitee_events(scan_landed_webhooks(spark, f"{out}/landed", kept), keep=kept)
    return events.select(
        "request_id", "received_at", "body", "webhook_event", "webhook_created_at",
        "invitee_email", "invitee_status", "event_id", "event_type_uri",
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over views named after the raw tables.

_LISTED_CTE = f"""
listed AS (
  SELECT page, CAST(i AS INTEGER) AS pos, collection[i + 1].uri AS uri,
         {_instant_sql("collection[i + 1].created_at")} AS listed_created_at
  FROM (SELECT page, collection, unnest(range(coalesce(len(collection), 0))) AS i FROM event_listing)
),
qualifying AS (SELECT * FROM listed WHERE listed_created_at > TIMESTAMP '2025-06-01 00:00:00'),
usable AS (SELECT uri, any_value(resource) AS resource FROM event_details WHERE resource IS NOT NULL GROUP BY uri)"""

EVENT_CURSOR_INGEST_SQL = "WITH " + _LISTED_CTE + """
SELECT q.uri, q.page, q.pos, q.listed_created_at, u.resource.status AS status
FROM qualifying q JOIN usable u ON u.uri = q.uri
"""

MISSING_EVENT_DETAILS_SQL = "WITH " + _LISTED_CTE + """
SELECT q.uri, q.page, q.pos, q.listed_created_at,
       CASE WHEN q.uri IN (SELECT uri FROM event_details WHERE uri IS NOT NULL) THEN 'empty' ELSE 'absent' END AS reason
FROM qualifying q WHERE q.uri IS NULL OR q.uri NOT IN (SELECT uri FROM usable)
"""

_ANSWERED_CTES = """
req AS (SELECT DISTINCT ON (request_id) * FROM webhook_requests),
c AS (
  SELECT request_id, timezone('UTC', received_at) AS received_at, method, body,
    CASE WHEN method = 'GET' THEN 'health'
         WHEN (method IS NULL OR method = 'POST') AND (body IS NULL OR json_valid(body)) THEN 'stored'
         WHEN method IS NULL OR method = 'POST' THEN 'invalid'
         ELSE 'rejected' END AS outcome,
    coalesce(json_valid(body) AND NOT regexp_matches(body, '^\\s*null\\s*$'), false) AS body_value
  FROM req
)"""

WEBHOOK_REQUEST_LANDING_SQL = "WITH " + _ANSWERED_CTES + """
SELECT request_id, received_at, method, outcome,
       CAST(CASE outcome WHEN 'invalid' THEN 500 WHEN 'rejected' THEN 405 ELSE 200 END AS INTEGER) AS status_code,
       outcome = 'stored' AND body_value AS landed,
       CAST(received_at AS DATE) AS ingestion_date
FROM c
"""

WEBHOOK_LOG_REPLAY_SQL = "WITH " + _ANSWERED_CTES + f"""
SELECT request_id, received_at, body,
       json_extract_string(body, '$.event') AS webhook_event,
       {_instant_sql("json_extract_string(body, '$.created_at')")} AS webhook_created_at,
       json_extract_string(body, '$.payload.email') AS invitee_email,
       json_extract_string(body, '$.payload.status') AS invitee_status,
       json_extract_string(body, '$.payload.scheduled_event.uri') AS event_id,
       json_extract_string(body, '$.payload.scheduled_event.event_type') AS event_type_uri
FROM c WHERE outcome = 'stored' AND body_value
"""
