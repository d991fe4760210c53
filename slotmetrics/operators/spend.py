"""Clean spend table: merge, restatements and rejects.

The clean table holds one row per (spend_date, channel), the newest report winning.
It is stored partitioned by ``spend_date`` and merged with dynamic partition
overwrite, so a batch rewrites only the days it touches; because the winner is
chosen by a total order on the report's lineage, merging is idempotent and
independent of batch order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmetrics.operators.silver import dedup_latest, spend_report_order
from slotmetrics.schemas import SILVER_SPEND_COLUMNS
from slotmetrics.sources.tables import scan_parquet_if_exists

SILVER_SPEND_TYPES = {
    "spend_date": "date",
    "channel": "string",
    "spend": "double",
    "source_date": "date",
    "source_pos": "int",
    "source_file": "string",
}


class SchemaMismatchError(ValueError):
    """The stored table does not have the clean spend columns."""


def union_with_existing(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows followed by new ones, matched by column name; duplicates stay.

    Differing column sets raise rather than being filled with NULLs, since that
    would silently blank stored history.
    """
    if set(existing.columns) != set(new.columns):
        raise SchemaMismatchError(
            f"cannot union columns {sorted(existing.columns)} with {sorted(new.columns)}"
        )
    return existing.unionByName(new)


def latest_spend(silver_rows: DataFrame) -> DataFrame:
    """One row per (spend_date, channel), NULLs equal: the newest report."""
    return dedup_latest(silver_rows, ["spend_date", "channel"], spend_report_order()).select(
        *SILVER_SPEND_COLUMNS
    )


def _check_stored_schema(stored: DataFrame) -> None:
    found = {f.name: f.dataType.simpleString() for f in stored.schema.fields}
    if set(found) != set(SILVER_SPEND_TYPES):
        raise SchemaMismatchError(
            f"stored spend table has columns {sorted(found)}, expected {sorted(SILVER_SPEND_TYPES)}"
        )
    for name, kind in SILVER_SPEND_TYPES.items():
        if name != "spend_date" and found[name] != kind:
            raise SchemaMismatchError(f"stored column {name} is {found[name]}, expected {kind}")


def stored_days(stored: DataFrame, days: list[dt.date | None]) -> DataFrame:
    """The stored rows of some spend days, None standing for rows without one."""
    day = F.col("spend_date").cast("date")
    wanted = day.isin([d for d in days if d is not None])
    if None in days:
        wanted = wanted | day.isNull()
    return stored.where(wanted).select(day.alias("spend_date"), *SILVER_SPEND_COLUMNS[1:])


def upsert_spend(batch: DataFrame, path: str) -> int:
    """Merge normalized spend rows into the clean table at ``path``.

    Returns the number of spend days rewritten (0 for an empty batch, which
    writes nothing).  A stored table with other columns raises before anything
    is written.  Only the days present in the batch are read back and replaced: their
    list, no longer than the calendar, prunes the stored table's partitions.
    """
    spark = batch.sparkSession
    batch = batch.select(*SILVER_SPEND_COLUMNS)
    stored = scan_parquet_if_exists(spark, path)
    if stored is not None:
        _check_stored_schema(stored)
    touched = [r.spend_date for r in batch.select("spend_date").distinct().collect()]
    if not touched:
        return 0
    combined = batch
    if stored is not None:
        combined = union_with_existing(stored_days(stored, touched), batch)
    merged = latest_spend(combined)
    (
        merged.hint("rebalance", "spend_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("spend_date")
        .parquet(path)
    )
    return len(touched)


def spend_rejects(silver_rows: DataFrame) -> DataFrame:
    """Records that cannot count toward the spend fact, with the first reason.

    Expects raw records joined with their parsed columns: the raw ``date``,
    ``channel`` and ``spend`` texts plus ``spend_date`` and ``spend_value``.
    """
    reason = (
        F.when(F.col("spend_date").isNull(), "bad_date")
        .when(F.col("channel").isNull(), "no_channel")
        .when(F.col("spend_value").isNull(), "bad_spend")
    )
    return silver_rows.select(
        "source_file", "source_pos", "date", "channel", "spend", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def restatement_audit(silver_rows: DataFrame) -> DataFrame:
    """Days and channels reported more than once: first and winning spend.

    One aggregation per key: ``min_by``/``max_by`` over the report order pick the
    earliest and the winning record without sorting whole groups.
    """
    order_key = F.struct(
        F.col("source_date"), F.col("source_pos"), F.col("source_file")
    )
    grouped = silver_rows.groupBy("spend_date", "channel").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("spend").alias("distinct_values"),
        F.min_by(F.struct("spend"), order_key).getField("spend").alias("first_spend"),
        F.max_by(F.struct("spend"), order_key).getField("spend").alias("final_spend"),
    )
    return grouped.where("reports >= 2").select(
        "spend_date",
        "channel",
        "reports",
        "distinct_values",
        "first_spend",
        "final_spend",
        (F.col("final_spend") - F.col("first_spend")).alias("change"),
    )
