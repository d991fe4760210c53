"""Raw documents to clean (silver) tables.

Each function is a narrow projection over the raw rows: no shuffle, one pass, the
nested documents read straight from the columnar scan.  Malformed values become
NULLs; no row is dropped except where a flattening has nothing to produce (an
empty page).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotmetrics.functions import (
    date_from_path,
    duration_minutes,
    first_organizer,
    nested_field,
    parse_date,
    parse_timestamp,
    spend_as_double,
    truncate_to_day,
)
from slotmetrics.schemas import SILVER_EVENT_COLUMNS, SILVER_INVITEE_COLUMNS, SILVER_SPEND_COLUMNS

# The day a spend file reports, taken from its name spend_data_YYYY-MM-DD.json.
SPEND_FILE_DATE_PATTERN = r"spend_data_([0-9]{4}-[0-9]{2}-[0-9]{2})[.]json$"


def spend_source_date(source_file: Column | str) -> Column:
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.try_to_date(F.regexp_extract(c, SPEND_FILE_DATE_PATTERN, 1), "yyyy-MM-dd")


def normalize_spend(raw: DataFrame) -> DataFrame:
    """Spend records (source_file, source_pos, date, channel, spend) to silver columns.

    ``spend_date`` is the leading real yyyy-MM-dd of ``date``; ``channel`` is kept
    exactly as sent; ``spend`` is a double only for plain numbers.  The lineage
    columns ``source_date`` (from the file name), ``source_pos`` and ``source_file``
    decide which report of a day wins.
    """
    return raw.select(
        parse_date("date").alias("spend_date"),
        F.col("channel"),
        spend_as_double("spend").alias("spend"),
        spend_source_date("source_file").alias("source_date"),
        F.col("source_pos").cast("int").alias("source_pos"),
        F.col("source_file"),
    )


def spend_report_order() -> list[Column]:
    """Newest report first: later file date, later position, then greater file name."""
    return [
        F.col("source_date").desc_nulls_last(),
        F.col("source_pos").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
    ]


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order``; NULL keys form a group of their own.

    The row-number filter lets Spark insert a partial per-key limit before the
    shuffle, so a key with very many rows is reduced map-side first.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def posexplode_struct_array(df: DataFrame, array: str, pos: str = "pos", element: str = "element") -> DataFrame:
    """One row per element of an array of structs, with its 0-based position.

    An empty or NULL array yields no rows; the other columns are kept.  The
    positions come from exploding one field's array, and each field is read as
    ``array.field[pos]``: Spark prunes such field arrays down to the Parquet scan,
    so only the element fields used later are read.  Exploding the whole array
    would read every field of every element.  A NULL element gives a struct
    whose fields are all NULL.
    """
    keep = [c for c in df.columns if c != array]
    fields = df.schema[array].dataType.elementType.fieldNames()
    parts = {name: f"_{element}_{i}" for i, name in enumerate(fields)}
    split = df.select(*keep, *[F.col(array).getField(name).alias(part) for name, part in parts.items()])
    walked = split.select("*", F.posexplode(F.col(parts[fields[0]])).alias(pos, "_first"))
    value = F.struct(*[F.get(F.col(part), F.col(pos)).alias(name) for name, part in parts.items()])
    return walked.select(*keep, F.col(pos), value.alias(element))


def explode_event_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each page's collection, as ``pos`` (0-based) and
    ``event``.  An empty or NULL collection yields no rows; other page columns
    are kept."""
    return posexplode_struct_array(pages, "collection", "pos", "event")


def flatten_scheduled_events(exploded: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Exploded page elements to the clean scheduled-events columns, then those in ``keep``."""
    e = F.col("event")
    start = parse_timestamp(e.getField("start_time"))
    end = parse_timestamp(e.getField("end_time"))
    organizer = first_organizer(e.getField("event_memberships"))
    return exploded.select(
        F.col("source_file"),
        F.col("pos").cast("int").alias("pos"),
        e.getField("uri").alias("event_id"),
        e.getField("name").alias("event_name"),
        e.getField("status").alias("status"),
        start.alias("start_time"),
        end.alias("end_time"),
        duration_minutes(start, end).alias("duration_minutes"),
        e.getField("event_type").alias("event_type_uri"),
        parse_timestamp(e.getField("created_at")).alias("event_created_at"),
        nested_field(e, "location.type").alias("location_type"),
        nested_field(e, "location.location").alias("location_detail"),
        organizer.getField("email").alias("organizer_email"),
        organizer.getField("name").alias("organizer_name"),
        nested_field(e, "calendar_event.external_id").alias("calendar_event_id"),
        date_from_path("source_file").alias("ingestion_date"),
        *keep,
    )


def event_pages_to_silver(pages: DataFrame) -> DataFrame:
    """Landed event pages (source_file, collection, ...) to the clean events table."""
    return flatten_scheduled_events(explode_event_pages(pages.select("source_file", "collection")))


def newest_event_rows(silver_events: DataFrame) -> DataFrame:
    """The newest row per event_id: latest ingestion day, then file, then position."""
    return dedup_latest(
        silver_events,
        ["event_id"],
        [
            F.col("ingestion_date").desc_nulls_last(),
            F.col("source_file").desc_nulls_last(),
            F.col("pos").desc_nulls_last(),
        ],
    )


def flatten_invitee_events(deliveries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Webhook deliveries to the clean invitee-events columns, one row per delivery.

    Columns named in ``keep`` are carried through unchanged after the clean ones.
    """
    p = F.col("payload")
    se = p.getField("scheduled_event")
    organizer = first_organizer(se.getField("event_memberships"))
    return deliveries.select(
        F.col("delivery_id"),
        F.col("received_at"),
        truncate_to_day("received_at").alias("ingestion_date"),
        F.col("event").alias("webhook_event"),
        parse_timestamp("created_at").alias("webhook_created_at"),
        p.getField("email").alias("invitee_email"),
        p.getField("name").alias("invitee_name"),
        parse_timestamp(p.getField("created_at")).alias("invitee_created_at"),
        p.getField("status").alias("invitee_status"),
        p.getField("rescheduled").alias("rescheduled"),
        p.getField("timezone").alias("timezone"),
        se.getField("uri").alias("event_id"),
        se.getField("name").alias("event_name"),
        parse_timestamp(se.getField("start_time")).alias("start_time"),
        parse_timestamp(se.getField("end_time")).alias("end_time"),
        se.getField("event_type").alias("event_type_uri"),
        organizer.getField("email").alias("organizer_email"),
        organizer.getField("name").alias("organizer_name"),
        *keep,
    )


__all__ = [
    "SILVER_EVENT_COLUMNS",
    "SILVER_INVITEE_COLUMNS",
    "SILVER_SPEND_COLUMNS",
    "dedup_latest",
    "event_pages_to_silver",
    "explode_event_pages",
    "flatten_invitee_events",
    "flatten_scheduled_events",
    "newest_event_rows",
    "normalize_spend",
    "spend_report_order",
    "spend_source_date",
]
