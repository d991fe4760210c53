"""Derived inputs shared by the jobs: clean tables and facts built from a raw folder.

These build the tables lazily from the raw files; nothing is written.  The jobs
that persist tables live in :mod:`slotmetrics.plans.refresh`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmetrics.operators.silver import (
    event_pages_to_silver,
    explode_event_pages,
    flatten_invitee_events,
    flatten_scheduled_events,
    newest_event_rows,
    normalize_spend,
)
from slotmetrics.operators.spend import latest_spend
from slotmetrics.operators.star import (
    event_type_dim,
    marketing_spend_fact,
    scheduled_events_fact,
    webhook_invitee_fact,
)
from slotmetrics.session import ensure_utc
from slotmetrics.sources.tables import read_table


def dimension(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return event_type_dim(read_table(spark, root, "event_type_map"))


def spend_records(spark: SparkSession, root: str) -> DataFrame:
    """Every spend record, parsed, lineage kept (one row per record)."""
    ensure_utc(spark)
    return normalize_spend(read_table(spark, root, "spend_reports"))


def clean_spend(spark: SparkSession, root: str) -> DataFrame:
    """The clean spend table as a merge of all records would leave it."""
    return latest_spend(spend_records(spark, root))


def spend_fact(spark: SparkSession, root: str) -> DataFrame:
    return marketing_spend_fact(clean_spend(spark, root))


def silver_events(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return event_pages_to_silver(read_table(spark, root, "event_pages"))


def newest_events(spark: SparkSession, root: str) -> DataFrame:
    """The newest row per event_id of the clean events table, before any filter."""
    return newest_event_rows(silver_events(spark, root))


def hosted_events(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`newest_events`, with ``hosts``: the emails of all members, organizer first."""
    ensure_utc(spark)
    exploded = explode_event_pages(read_table(spark, root, "event_pages").select("source_file", "collection"))
    hosts = F.col("event.event_memberships").getField("user_email").alias("hosts")
    return newest_event_rows(flatten_scheduled_events(exploded, keep=[hosts]))


def booking_fact(spark: SparkSession, root: str) -> DataFrame:
    return scheduled_events_fact(silver_events(spark, root), dimension(spark, root))


def silver_invitees(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return flatten_invitee_events(read_table(spark, root, "webhook_deliveries"))


def invitee_fact(spark: SparkSession, root: str) -> DataFrame:
    return webhook_invitee_fact(silver_invitees(spark, root), dimension(spark, root))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) for the same derived inputs, written as common
# table expressions over views named after the raw tables.  The tests run it next
# to the Spark jobs and compare results; it states the rules independently of the
# DataFrame code.

ISO_INSTANT_SQL = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$'"


def _instant_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, {ISO_INSTANT_SQL}) "
        f"THEN timezone('UTC', try_cast({expr} AS TIMESTAMPTZ)) END"
    )


SPEND_FACT_CTES = f"""
spend_rows AS (
  SELECT
    CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS spend_date,
    channel,
    CASE WHEN regexp_matches(spend, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN try_cast(spend AS DOUBLE) END AS spend,
    CAST(try_strptime(regexp_extract(source_file, 'spend_data_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})[.]json$', 1), '%Y-%m-%d') AS DATE) AS source_date,
    CAST(source_pos AS INTEGER) AS source_pos,
    source_file,
    date AS raw_date,
    spend AS raw_spend
  FROM spend_reports
),
clean_spend AS (
  SELECT spend_date, channel, spend, source_date, source_pos, source_file FROM (
    SELECT *, row_number() OVER (
      PARTITION BY spend_date, channel
      ORDER BY source_date DESC NULLS LAST, source_pos DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM spend_rows) WHERE rn = 1
),
spend_fact AS (
  SELECT spend_date, channel, CAST(spend AS DECIMAL(18,2)) AS spend
  FROM clean_spend WHERE spend_date IS NOT NULL AND channel IS NOT NULL
)"""

BOOKING_FACT_CTES = f"""
page_elements AS (
  SELECT source_file, i AS pos, collection[i + 1] AS e
  FROM (SELECT source_file, collection, unnest(range(coalesce(len(collection), 0))) AS i FROM event_pages)
),
silver_events AS (
  SELECT
    source_file,
    CAST(pos AS INTEGER) AS pos,
    e.uri AS event_id,
    e.name AS event_name,
    e.status AS status,
    {_instant_sql("e.start_time")} AS start_time,
    {_instant_sql("e.end_time")} AS end_time,
    e.event_type AS event_type_uri,
    {_instant_sql("e.created_at")} AS event_created_at,
    e.location.type AS location_type,
    e.location.location AS location_detail,
    e.event_memberships[1].user_email AS organizer_email,
    e.event_memberships[1].user_name AS organizer_name,
    e.calendar_event.external_id AS calendar_event_id,
    CAST(try_strptime(regexp_extract(source_file, '(^|/)([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 2), '%Y/%m/%d') AS DATE) AS ingestion_date
  FROM page_elements
),
silver_events_timed AS (
  SELECT *, CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0) AS BIGINT) AS duration_minutes
  FROM silver_events
),
newest_events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY ingestion_date DESC NULLS LAST, source_file DESC NULLS LAST, pos DESC NULLS LAST) AS rn
    FROM silver_events_timed) WHERE rn = 1
),
booking_fact AS (
  SELECT n.* EXCLUDE (pos), m.channel, m.campaign, CAST(n.event_created_at AS DATE) AS booking_date
  FROM newest_events n JOIN event_type_map m ON n.event_type_uri = m.event_type_uri
  WHERE n.status = 'active' AND m.channel IS NOT NULL
)"""

INVITEE_FACT_CTES = f"""
silver_invitees AS (
  SELECT
    delivery_id,
    timezone('UTC', received_at) AS received_at,
    CAST(timezone('UTC', received_at) AS DATE) AS ingestion_date,
    event AS webhook_event,
    {_instant_sql("created_at")} AS webhook_created_at,
    payload.email AS invitee_email,
    payload.name AS invitee_name,
    {_instant_sql("payload.created_at")} AS invitee_created_at,
    payload.status AS invitee_status,
    payload.rescheduled AS rescheduled,
    payload.timezone AS timezone,
    payload.scheduled_event.uri AS event_id,
    payload.scheduled_event.name AS event_name,
    {_instant_sql("payload.scheduled_event.start_time")} AS start_time,
    {_instant_sql("payload.scheduled_event.end_time")} AS end_time,
    payload.scheduled_event.event_type AS event_type_uri,
    payload.scheduled_event.event_memberships[1].user_email AS organizer_email,
    payload.scheduled_event.event_memberships[1].user_name AS organizer_name
  FROM webhook_deliveries
),
invitee_fact AS (
  SELECT i.*, m.channel, m.campaign
  FROM silver_invitees i LEFT JOIN event_type_map m ON i.event_type_uri = m.event_type_uri
),
invitee_state AS (
  SELECT
    event_id, invitee_email, invitee_status, rescheduled, event_type_uri,
    coalesce(invitee_status = 'active', false) AS live,
    first_booked_at, deliveries
  FROM (
    SELECT *,
      min(invitee_created_at) OVER pair AS first_booked_at,
      count(*) OVER pair AS deliveries,
      row_number() OVER (pair ORDER BY webhook_created_at DESC NULLS LAST,
        coalesce(webhook_event = 'invitee.canceled', false) DESC,
        delivery_id DESC NULLS LAST) AS rn
    FROM silver_invitees
    WINDOW pair AS (PARTITION BY event_id, invitee_email))
  WHERE rn = 1
)"""
