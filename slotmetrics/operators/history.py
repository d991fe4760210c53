"""Scheduled events over time: every state they went through, and a bookings fact kept current.

Pages land an event again when it changes. Its rows are ordered by day, file and position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotmetrics.operators.silver import newest_event_rows
from slotmetrics.session import cut_lineage
from slotmetrics.sources.tables import scan_parquet_if_exists

STATE = ["status", "start_time", "end_time", "event_type_uri", "organizer_email"]

# What tells an event's rows apart, in the order in which they count.
LANDED = ["ingestion_date", "source_file", "pos"]


def version_history(silver_events: DataFrame) -> DataFrame:
    """One row per event and version: a state, and the days on which it held.

    A day's state is that of the last row landed on it. Everything happens within one shuffle by
    event.
    """
    rows = silver_events.where(F.col("event_id").isNotNull() & F.col("ingestion_date").isNotNull())
    in_order = Window.partitionBy("event_id").orderBy(*LANDED)
    rows = rows.select("event_id", *LANDED, F.struct(*STATE).alias("state"))
    last_of_day = rows.withColumn("_next", F.lead("ingestion_date").over(in_order)).where("_next is null or _next != ingestion_date")
    changed = last_of_day.withColumn("_before", F.lag("state").over(in_order)).where("not (_before <=> state)")
    return changed.select(
        "event_id",
        F.row_number().over(in_order).cast("bigint").alias("version"),
        F.col("ingestion_date").alias("valid_from"),
        F.lead("ingestion_date").over(in_order).alias("valid_to"),
        "state.*",
    )


def _same_event(a: str, b: str) -> Column:
    return F.col(f"{a}.event_id").eqNullSafe(F.col(f"{b}.event_id"))


def merge_event_rows(landed: DataFrame, path: str) -> int:
    """Merge newly landed event rows into the stored ones at ``path``; the number of days rewritten.

    ``landed`` has event_id, the columns of ``LANDED`` and any others, the same ones each time.

    The table keeps each row that ever was an event's newest, partitioned by ingestion_date, and
    ``current`` marks the one that still is. An older row that arrives late therefore changes
    nothing, nor does a batch that comes again, also after a merge that broke off. Only the narrow
    key columns of stored rows are compared with the batch, and only days in which a row is added or
    loses its mark are read in full and replaced. Their list is no longer than the calendar.
    """
    spark = landed.sparkSession
    batch = cut_lineage(newest_event_rows(landed))
    stored = scan_parquet_if_exists(spark, path)
    if stored is None:
        stored = batch.limit(0).withColumn("current", F.lit(True))
    stored = stored.select(*batch.columns, "current").withColumn("ingestion_date", F.col("ingestion_date").cast("date"))
    keys = stored.select("event_id", *LANDED, "current").alias("old").join(batch.select("event_id").alias("new"), _same_event("old", "new"), "left_semi")
    both = keys.unionByName(batch.select("event_id", *LANDED, F.lit(None).cast("boolean").alias("current")))
    # The same row may be stored already; then the stored one counts.
    newest_first = Window.partitionBy("event_id").orderBy(*[F.col(c).desc_nulls_last() for c in LANDED], F.col("current").isNull())
    ranked = both.withColumn("newest", F.row_number().over(newest_first) == 1)
    changes = cut_lineage(ranked.where("newest and current is null or current != newest").select("event_id", *LANDED, "newest", F.col("current").isNull().alias("added")))
    days = [r[0] for r in changes.select("ingestion_date").distinct().collect()]
    if not days:
        return 0
    day = F.col("ingestion_date")
    touched = stored.where(day.isin([d for d in days if d is not None]) | (day.isNull() if None in days else F.lit(False)))
    same_row = _same_event("s", "c")
    for column in LANDED:
        same_row = same_row & F.col(f"s.{column}").eqNullSafe(F.col(f"c.{column}"))
    kept = touched.alias("s").join(changes.where("not added").alias("c"), same_row, "left")
    kept = kept.select(*[F.col(f"s.{c}") for c in batch.columns], F.coalesce("c.newest", "s.current").alias("current"))
    added = batch.alias("s").join(changes.where("added").alias("c"), same_row, "left_semi").withColumn("current", F.lit(True))
    (
        kept.unionByName(added)
        .hint("rebalance", "ingestion_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingestion_date")
        .parquet(path)
    )
    return len(days)


def read_current_events(spark: SparkSession, path: str) -> DataFrame:
    """The newest row of every event merged so far."""
    return spark.read.parquet(path).where("current").drop("current").withColumn("ingestion_date", F.col("ingestion_date").cast("date"))
