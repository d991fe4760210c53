"""Structured Streaming jobs over landed webhook deliveries and spend files.

All streams read files as they land, keep their progress (and any state) in a
checkpoint folder, and write with sinks that commit each micro-batch exactly once:
the Parquet file sink, or ``foreachBatch`` writes that are idempotent per batch
(a retried batch rewrites the same partitions with the same rows).  Each
``start_*`` function starts one run with an ``availableNow`` trigger: it
processes whatever has landed and stops; starting it again with the same
checkpoint continues where the last run ended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotmetrics.functions import content_key
from slotmetrics.operators.invitees import CANCELED, CREATED, invitee_latest_state
from slotmetrics.operators.silver import flatten_invitee_events, normalize_spend
from slotmetrics.operators.spend import upsert_spend
from slotmetrics.operators.star import webhook_invitee_fact
from slotmetrics.schemas import SILVER_INVITEE_COLUMNS
from slotmetrics.sources.landing import (
    JSON_TIMESTAMP_FORMAT,
    LANDED_BODY_DDL,
    SPEND_FILE_GLOB,
    _relative_path,
    parse_landed_bodies,
    spend_records,
)
from slotmetrics.sources.tables import scan_parquet_if_exists

# A delivery landing more than this long after it was sent is late for the live counts.
LATE_AFTER = "6 hours"
LATE_AFTER_SECONDS = 6 * 3600


def read_landed_webhooks(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Landed deliveries as a stream, files picked up in landing order."""
    reader = (
        spark.readStream.schema(LANDED_BODY_DDL)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("recursiveFileLookup", "true")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return parse_landed_bodies(reader.json(landing))


def stream_invitee_events(
    spark: SparkSession, landing: str, dim: DataFrame, sink: str, checkpoint: str
) -> StreamingQuery:
    """Append every landed delivery to the invitee fact, partitioned by day.

    Stateless: each delivery is transformed on its own, joined to the static
    dimension, and nothing is dropped for being late.
    """
    fact = webhook_invitee_fact(flatten_invitee_events(read_landed_webhooks(spark, landing)), dim)
    return (
        fact.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("ingestion_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def _with_copy_key(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_copy_key", content_key("event", "created_at", "payload"))


def start_live_bookings_hourly(
    spark: SparkSession, landing: str, dim: DataFrame, sink: str, late_sink: str, checkpoint: str
) -> tuple[StreamingQuery, StreamingQuery]:
    """Hourly bookings and cancellations per channel, late deliveries set aside.

    A delivery is late when it landed more than six hours after it was sent; late
    deliveries go to ``late_sink`` instead of being counted.  Copies of a delivery
    count once.  The watermark trails the newest send time by the same six hours,
    so every on-time delivery is still accepted, and an hour's counts are written
    to ``sink`` once the watermark has passed the hour: after that no on-time
    delivery can change it.  A sender's clock may run ahead, so a delivery moves the
    watermark no further than the time it landed; it is still counted under the hour
    it names, in a row of its own, and :func:`hourly_bookings` adds those up.  Its
    copies count once if they land within the same six hours.
    """
    raw = _with_copy_key(read_landed_webhooks(spark, landing))
    rows = webhook_invitee_fact(flatten_invitee_events(raw, keep=["_copy_key"]), dim, keep=["_copy_key"])
    timed = rows.where(F.col("webhook_created_at").isNotNull())
    lag = F.unix_micros("real_time_ingestion_timestamp") - F.unix_micros("webhook_created_at")
    is_late = lag > F.lit(LATE_AFTER_SECONDS * 1_000_000)
    late = (
        timed.where(is_late)
        .drop("_copy_key")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/late")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(late_sink)
    )
    counted = (
        timed.where(~is_late)
        .withColumn("_clock", F.least("webhook_created_at", "real_time_ingestion_timestamp"))
        .withWatermark("_clock", LATE_AFTER)
        .dropDuplicatesWithinWatermark(["_copy_key"])
        .withColumn("hour", F.date_trunc("hour", "webhook_created_at"))
        .groupBy(F.window("_clock", "1 hour"), "hour", "channel")
        .agg(
            F.count(F.when(F.col("webhook_event") == CREATED, 1)).alias("created"),
            F.count(F.when(F.col("webhook_event") == CANCELED, 1)).alias("canceled"),
        )
        .select(
            F.col("hour").alias("window_start"),
            "channel",
            "created",
            "canceled",
            (F.col("created") - F.col("canceled")).alias("net"),
        )
    )
    windows = (
        counted.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/windows")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    return late, windows


def hourly_bookings(spark: SparkSession, sink: str, checkpoint: str) -> DataFrame:
    """The live counts of everything that has arrived, one row per hour and channel."""
    rows = spark.read.parquet(sink).unionByName(open_hourly_windows(spark, checkpoint))
    return rows.groupBy("window_start", "channel").agg(*(F.sum(c).alias(c) for c in ("created", "canceled", "net")))


def open_hourly_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Hours still open in the live counts' state (not yet past the watermark).

    Read with the state data source from the checkpoint; together with the
    written hours this gives the counts of everything that has arrived.
    """
    operators = spark.read.format("state-metadata").load(f"{checkpoint}/windows").collect()
    aggregate = [r["operatorId"] for r in operators if r["operatorName"] == "stateStoreSave"]
    state = spark.read.format("statestore").option("operatorId", aggregate[0]).load(f"{checkpoint}/windows")
    # The state holds one count buffer per aggregate, in the order they were declared.
    # A struct cast is positional, which names the two buffers.
    named = F.col("value").cast("struct<created:bigint,canceled:bigint>")
    counts = state.select(
        F.col("key.hour").alias("window_start"),
        F.col("key.channel").alias("channel"),
        named.getField("created").alias("created"),
        named.getField("canceled").alias("canceled"),
    )
    return counts.withColumn("net", F.col("created") - F.col("canceled"))


def merge_by_key(table: str, keys: list[str], buckets: int):
    """A ``foreachBatch`` function that upserts a batch's rows into ``table`` by ``keys``.

    The table is partitioned by a hash bucket of the key (NULL equal to NULL);
    only the buckets a batch touches are read and rewritten, and a retried batch
    rewrites them with the same rows.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        updated = batch.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).persist()
        touched = [r.bucket for r in updated.select("bucket").distinct().collect()]
        stored = scan_parquet_if_exists(batch.sparkSession, table)
        merged = updated
        if stored is not None:
            same = reduce(lambda a, b: a & b, (F.col(f"c.{k}").eqNullSafe(F.col(f"u.{k}")) for k in keys))
            current = stored.where(F.col("bucket").isin(touched))
            merged = current.alias("c").join(updated.alias("u"), same, "left_anti").unionByName(updated)
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)
        updated.unpersist()

    return merge


def start_invitee_state_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, buckets: int = 16
) -> StreamingQuery:
    """Keep each invitee's latest state in ``table``, updated in place.

    The per-(event, invitee) state lives in the streaming aggregation's state
    store; every micro-batch emits the pairs it changed, and those rows replace
    their old versions in the table.  The table is partitioned by a hash bucket of
    the pair, so a batch rewrites only the buckets it touches.  The latest state
    is chosen by send time, so a delivery arriving after a newer one changes
    nothing.
    """
    state = invitee_latest_state(flatten_invitee_events(read_landed_webhooks(spark, landing)))
    return (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge_by_key(table, ["event_id", "invitee_email"], buckets))
        .trigger(availableNow=True)
        .start()
    )


def read_invitee_state(spark: SparkSession, table: str) -> DataFrame:
    from slotmetrics.operators.invitees import STATE_COLUMNS

    return spark.read.parquet(table).select(*STATE_COLUMNS)


# Rows of one day of sending that are compared and written together.
ROWS_PER_SHARE = 250_000


def append_new_groups(table: str):
    """A ``foreachBatch`` function that adds the first copy of each delivery not yet in ``table``.

    Copies were sent at the same time, so they share a partition by the day of sending,
    and only the days of the batch are looked up.  A retried batch finds what it has
    already written and adds the rest.  Rows are shuffled once, by day and, on very full
    days, by shares of it: copies meet there, and each day is written in few files.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        sent = batch.withColumn("sent_on", F.to_date("webhook_created_at"))
        days = {r["sent_on"]: r["count"] for r in sent.groupBy("sent_on").count().collect()}
        rows = sent.select("sent_on", "_copy_key", F.struct(*SILVER_INVITEE_COLUMNS).alias("_row"))
        stored = scan_parquet_if_exists(batch.sparkSession, table)
        if stored is not None:
            sent_on = F.col("sent_on").cast("date")
            known = stored.where(sent_on.isin([d for d in days if d is not None]) | (sent_on.isNull() & F.lit(None in days)))
            rows = rows.unionByName(known.select(sent_on.alias("sent_on"), "_copy_key"), allowMissingColumns=True)
        shares = 1 + max(days.values(), default=0) // ROWS_PER_SHARE
        place = ["sent_on", "_share"]
        groups = (
            rows.withColumn("_share", F.pmod(F.xxhash64("_copy_key"), F.lit(shares)))
            .repartition(*place)
            .groupBy(*place, "_copy_key")
            .agg(
                F.min_by("_row", F.when(F.col("_row").isNotNull(), F.struct("_row.received_at", "_row.delivery_id"))).alias("_first"),
                F.bool_or(F.col("_row").isNull()).alias("_known"),
            )
        )
        new = groups.where(~F.col("_known")).select("_copy_key", "_first.*", "sent_on")
        new.write.mode("append").partitionBy("sent_on").parquet(table)

    return append


def start_dedup_stream(spark: SparkSession, landing: str, table: str, checkpoint: str) -> StreamingQuery:
    """Add exactly one row per delivered change to ``table``, dropping redeliveries.

    Copies (equal event, send time and payload) share a content digest.  Of those that
    arrive together the one that landed first stays (then the smallest delivery id);
    later ones find it in the table, which serves as the state across restarts.  Rows
    are only ever added, so readers downstream see each change once.
    """
    raw = _with_copy_key(read_landed_webhooks(spark, landing))
    return (
        flatten_invitee_events(raw, keep=["_copy_key"])
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append_new_groups(table))
        .trigger(availableNow=True)
        .start()
    )


def read_spend_file_stream(spark: SparkSession, root: str) -> DataFrame:
    """Spend files landing below ``root`` as a stream of records."""
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", SPEND_FILE_GLOB)
        .load(root)
        .select(_relative_path(F.col("_metadata.file_path"), root).alias("source_file"), "value")
    )
    return spend_records(files)


def start_spend_stream(spark: SparkSession, root: str, table: str, checkpoint: str) -> StreamingQuery:
    """Merge spend files into the clean spend table as they land.

    Every micro-batch is merged with the same upsert as the batch job, which
    rewrites only the spend days the batch touches and always keeps the newest
    report, so a retried batch or a file arriving after a newer one changes
    nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_spend(normalize_spend(batch), table)

    return (
        read_spend_file_stream(spark, root)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
