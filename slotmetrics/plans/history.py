"""Jobs over the history of scheduled events: their versions, and a bookings fact kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmetrics.functions import date_from_path, truncate_to_day
from slotmetrics.operators.history import merge_event_rows, read_current_events, version_history
from slotmetrics.operators.silver import event_pages_to_silver
from slotmetrics.operators.star import attribute_channel, filter_active_attributed
from slotmetrics.plans.inputs import BOOKING_FACT_CTES, dimension, silver_events
from slotmetrics.plans.refresh import FACT_COLUMNS, SCHEDULED_EVENTS_FACT_BUILD_SQL
from slotmetrics.session import ensure_utc, fresh_dir
from slotmetrics.sources.tables import read_table


def event_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each scheduled event with the days on which it held."""
    return version_history(silver_events(spark, root))


def merge_event_pages(pages: DataFrame, dim: DataFrame, path: str) -> int:
    """Bring the bookings fact at ``path`` up to date with newly landed pages alone."""
    rows = attribute_channel(event_pages_to_silver(pages), dim)
    return merge_event_rows(rows.withColumn("booking_date", truncate_to_day("event_created_at")), path)


def read_bookings_fact(spark: SparkSession, path: str) -> DataFrame:
    """The bookings fact that :func:`merge_event_pages` keeps: newest rows that are active and attributed."""
    return filter_active_attributed(read_current_events(spark, path)).select(*FACT_COLUMNS)


def bookings_fact_incremental(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The bookings fact, merged from the landed pages month by month.

    With the folder ``out`` of an earlier run, only what has changed since is written.
    """
    ensure_utc(spark)
    path = f"{out or fresh_dir(spark, 'bookings_fact_incremental')}/bookings_fact"
    pages, dim = read_table(spark, root, "event_pages"), dimension(spark, root)
    month = F.trunc(date_from_path("source_file"), "month")
    for row in pages.select(month.alias("month")).distinct().orderBy("month").collect():
        merge_event_pages(pages.where(month.eqNullSafe(F.lit(row.month))), dim, path)
    return read_bookings_fact(spark, path)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over views named after the raw tables.

BOOKINGS_FACT_INCREMENTAL_SQL = SCHEDULED_EVENTS_FACT_BUILD_SQL

EVENT_VERSION_HISTORY_SQL = "WITH " + BOOKING_FACT_CTES + """,
days AS (
  SELECT event_id, ingestion_date AS day, status, start_time, end_time, event_type_uri, organizer_email,
         row(status, start_time, end_time, event_type_uri, organizer_email) AS state
  FROM silver_events WHERE event_id IS NOT NULL AND ingestion_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id, ingestion_date ORDER BY source_file DESC, pos DESC) = 1
),
changed AS (
  SELECT * FROM days WINDOW w AS (PARTITION BY event_id ORDER BY day)
  QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT event_id, row_number() OVER w AS version, day AS valid_from, lead(day) OVER w AS valid_to,
       status, start_time, end_time, event_type_uri, organizer_email
FROM changed WINDOW w AS (PARTITION BY event_id ORDER BY day)
"""
