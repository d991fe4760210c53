"""Table-building jobs: clean tables, the dimension, the facts and the full refresh.

Every job writes its table and returns what was written, read back from storage,
so the result is exactly what downstream readers see.  Outputs go to the given
folder, or to a fresh folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmetrics.functions import parse_date, spend_as_double
from slotmetrics.operators import spend
from slotmetrics.operators.silver import event_pages_to_silver as flatten_pages
from slotmetrics.operators.silver import flatten_invitee_events, normalize_spend
from slotmetrics.operators.star import (
    event_type_dim,
    marketing_spend_fact,
    scheduled_events_fact,
    webhook_invitee_fact,
)
from slotmetrics.plans.inputs import BOOKING_FACT_CTES, INVITEE_FACT_CTES, SPEND_FACT_CTES
from slotmetrics.schemas import SILVER_EVENT_COLUMNS, SILVER_INVITEE_COLUMNS, SILVER_SPEND_COLUMNS
from slotmetrics.session import ensure_utc, fresh_dir
from slotmetrics.sources.tables import read_table, write_parquet_overwrite, write_partitioned_fact

FACT_COLUMNS = [
    "event_id", "event_name", "status", "start_time", "end_time", "duration_minutes",
    "event_type_uri", "event_created_at", "location_type", "location_detail",
    "organizer_email", "organizer_name", "calendar_event_id", "ingestion_date",
    "source_file", "channel", "campaign", "booking_date",
]

INVITEE_FACT_COLUMNS = [
    "delivery_id", "real_time_ingestion_timestamp", "ingestion_date", "webhook_event",
    "webhook_created_at", "invitee_email", "invitee_name", "invitee_created_at",
    "invitee_status", "rescheduled", "timezone", "event_id", "event_name", "start_time",
    "end_time", "event_type_uri", "organizer_email", "organizer_name", "channel", "campaign",
]


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    ensure_utc(spark)
    return out or fresh_dir(spark, job)


def read_clean_spend(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.parquet(path)
    return stored.select(
        F.col("spend_date").cast("date").alias("spend_date"), *SILVER_SPEND_COLUMNS[1:]
    )


def spend_silver_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge all spend records into the clean spend table (partitioned by day)."""
    out = _out(spark, out, "spend_silver_upsert")
    spend.upsert_spend(normalize_spend(read_table(spark, root, "spend_reports")), f"{out}/clean_spend")
    return read_clean_spend(spark, f"{out}/clean_spend")


def spend_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Spend records that cannot count toward the fact, with the first reason.

    The rejects are written beside the clean spend table so they can be fixed at
    the source and replayed.
    """
    out = _out(spark, out, "spend_rejects")
    raw = read_table(spark, root, "spend_reports")
    spend.upsert_spend(normalize_spend(raw), f"{out}/clean_spend")
    checked = raw.select(
        "source_file",
        F.col("source_pos").cast("int").alias("source_pos"),
        "date",
        "channel",
        "spend",
        parse_date("date").alias("spend_date"),
        spend_as_double("spend").alias("spend_value"),
    )
    write_parquet_overwrite(spend.spend_rejects(checked), f"{out}/spend_rejects")
    return spark.read.parquet(f"{out}/spend_rejects")


def spend_restatement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Days and channels reported more than once, with the first and final value."""
    ensure_utc(spark)
    return spend.restatement_audit(normalize_spend(read_table(spark, root, "spend_reports")))


def marketing_spend_fact_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the daily spend fact from the clean spend table, by spend_date."""
    out = _out(spark, out, "marketing_spend_fact_build")
    spend.upsert_spend(normalize_spend(read_table(spark, root, "spend_reports")), f"{out}/clean_spend")
    fact = marketing_spend_fact(read_clean_spend(spark, f"{out}/clean_spend"))
    write_partitioned_fact(fact, f"{out}/marketing_spend_fact", "spend_date")
    stored = spark.read.parquet(f"{out}/marketing_spend_fact")
    return stored.select(F.col("spend_date").cast("date").alias("spend_date"), "channel", "spend")


def event_pages_to_silver(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten landed event pages into the clean scheduled-events table."""
    out = _out(spark, out, "event_pages_to_silver")
    write_parquet_overwrite(flatten_pages(read_table(spark, root, "event_pages")), f"{out}/clean_events")
    return spark.read.parquet(f"{out}/clean_events").select(*SILVER_EVENT_COLUMNS)


def webhook_deliveries_to_silver(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten landed webhook deliveries into the clean invitee-events table."""
    out = _out(spark, out, "webhook_deliveries_to_silver")
    silver = flatten_invitee_events(read_table(spark, root, "webhook_deliveries"))
    write_parquet_overwrite(silver, f"{out}/clean_invitee_events")
    return spark.read.parquet(f"{out}/clean_invitee_events").select(*SILVER_INVITEE_COLUMNS)


def event_type_dim_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the event-type dimension, refusing a repeated event type."""
    out = _out(spark, out, "event_type_dim_build")
    dim = event_type_dim(read_table(spark, root, "event_type_map"))
    write_parquet_overwrite(dim, f"{out}/event_type_dim")
    return spark.read.parquet(f"{out}/event_type_dim")


def scheduled_events_fact_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the bookings fact, rebuilt whole and partitioned by ingestion_date."""
    out = _out(spark, out, "scheduled_events_fact_build")
    dim = event_type_dim(read_table(spark, root, "event_type_map"))
    fact = scheduled_events_fact(flatten_pages(read_table(spark, root, "event_pages")), dim)
    write_partitioned_fact(fact, f"{out}/scheduled_events_fact", "ingestion_date")
    stored = spark.read.parquet(f"{out}/scheduled_events_fact")
    return stored.withColumn("ingestion_date", F.col("ingestion_date").cast("date")).select(*FACT_COLUMNS)


def webhook_invitee_fact_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the invitee fact, partitioned by ingestion_date."""
    out = _out(spark, out, "webhook_invitee_fact_build")
    dim = event_type_dim(read_table(spark, root, "event_type_map"))
    fact = webhook_invitee_fact(flatten_invitee_events(read_table(spark, root, "webhook_deliveries")), dim)
    write_partitioned_fact(fact, f"{out}/webhook_invitee_fact", "ingestion_date")
    stored = spark.read.parquet(f"{out}/webhook_invitee_fact")
    return stored.withColumn("ingestion_date", F.col("ingestion_date").cast("date")).select(*INVITEE_FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over views named after the raw tables.

SPEND_SILVER_UPSERT_SQL = "WITH " + SPEND_FACT_CTES + "\nSELECT * FROM clean_spend"

SPEND_REJECTS_SQL = "WITH " + SPEND_FACT_CTES + """
SELECT source_file, source_pos, raw_date AS date, channel, raw_spend AS spend,
       CASE WHEN spend_date IS NULL THEN 'bad_date' WHEN channel IS NULL THEN 'no_channel' ELSE 'bad_spend' END AS reason
FROM spend_rows WHERE spend_date IS NULL OR channel IS NULL OR spend IS NULL
"""

SPEND_RESTATEMENT_AUDIT_SQL = "WITH " + SPEND_FACT_CTES + """,
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY spend_date, channel ORDER BY source_date NULLS FIRST, source_pos NULLS FIRST, source_file NULLS FIRST) AS first_rn,
    row_number() OVER (PARTITION BY spend_date, channel ORDER BY source_date DESC NULLS LAST, source_pos DESC NULLS LAST, source_file DESC NULLS LAST) AS last_rn,
    count(*) OVER (PARTITION BY spend_date, channel) AS reports
  FROM spend_rows
)
SELECT spend_date, channel, any_value(reports) AS reports, count(DISTINCT spend) AS distinct_values,
       max(spend) FILTER (WHERE first_rn = 1) AS first_spend, max(spend) FILTER (WHERE last_rn = 1) AS final_spend,
       max(spend) FILTER (WHERE last_rn = 1) - max(spend) FILTER (WHERE first_rn = 1) AS change
FROM ranked GROUP BY spend_date, channel HAVING any_value(reports) >= 2
"""

MARKETING_SPEND_FACT_BUILD_SQL = "WITH " + SPEND_FACT_CTES + "\nSELECT * FROM spend_fact"

EVENT_PAGES_TO_SILVER_SQL = "WITH " + BOOKING_FACT_CTES + "\nSELECT " + ", ".join(SILVER_EVENT_COLUMNS) + " FROM silver_events_timed"

WEBHOOK_DELIVERIES_TO_SILVER_SQL = "WITH " + INVITEE_FACT_CTES + "\nSELECT * FROM silver_invitees"

EVENT_TYPE_DIM_BUILD_SQL = "SELECT event_type_uri, channel, campaign FROM event_type_map"

SCHEDULED_EVENTS_FACT_BUILD_SQL = "WITH " + BOOKING_FACT_CTES + "\nSELECT " + ", ".join(FACT_COLUMNS) + " FROM booking_fact"

WEBHOOK_INVITEE_FACT_BUILD_SQL = "WITH " + INVITEE_FACT_CTES + "\nSELECT " + ", ".join(
    "received_at AS real_time_ingestion_timestamp" if c == "real_time_ingestion_timestamp" else c
    for c in INVITEE_FACT_COLUMNS
) + " FROM invitee_fact"
