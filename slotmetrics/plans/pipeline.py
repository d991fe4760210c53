"""End-to-end jobs: the bronze-to-gold refresh, catalog registration and metric views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmetrics.operators import kpis, spend
from slotmetrics.operators.silver import event_pages_to_silver, flatten_invitee_events, normalize_spend
from slotmetrics.operators.star import (
    event_type_dim,
    marketing_spend_fact,
    scheduled_events_fact,
    webhook_invitee_fact,
)
from slotmetrics.plans import bookings
from slotmetrics.plans.inputs import booking_fact, invitee_fact, spend_fact
from slotmetrics.session import ensure_utc, fresh_dir
from slotmetrics.sources.tables import (
    RAW_TABLES,
    scan_catalog_table,
    table_path,
    write_parquet_overwrite,
    write_partitioned_fact,
)


def infer_and_register(spark: SparkSession, name: str, path: str, source: str = "parquet") -> DataFrame:
    """Register the files at ``path`` as table ``name`` (schema read from the files).

    A previous registration of the name is dropped first; for an external table
    that removes only the catalog entry, never the files.  A managed table of that
    name is refused, as dropping it would delete its data.  Partitioned tables get
    their partition folders registered too.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; registering files under its name would delete its data")
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=path, source=source)
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    return scan_catalog_table(spark, name)


def run_pipeline(spark: SparkSession, root: str, dim: DataFrame, out: str) -> DataFrame:
    """Build the clean tables and facts under ``out`` from the raw tables at
    ``root``, register each by name, and return cost per booking per channel
    read back from the stored facts, exactly as a scheduled refresh reads them.
    """
    spend.upsert_spend(normalize_spend(spark.read.parquet(table_path(root, "spend_reports"))), f"{out}/clean_spend")
    write_parquet_overwrite(event_pages_to_silver(spark.read.parquet(table_path(root, "event_pages"))), f"{out}/clean_scheduled_events")
    write_parquet_overwrite(
        flatten_invitee_events(spark.read.parquet(table_path(root, "webhook_deliveries"))),
        f"{out}/clean_invitee_events",
    )
    write_parquet_overwrite(dim, f"{out}/event_type_dim")

    clean_spend = infer_and_register(spark, "clean_marketing_spend", f"{out}/clean_spend").withColumn(
        "spend_date", F.col("spend_date").cast("date")
    )
    clean_events = infer_and_register(spark, "clean_scheduled_events", f"{out}/clean_scheduled_events")
    clean_invitees = infer_and_register(spark, "clean_webhook_invitee_events", f"{out}/clean_invitee_events")
    stored_dim = infer_and_register(spark, "event_type_dim", f"{out}/event_type_dim")

    write_partitioned_fact(scheduled_events_fact(clean_events, stored_dim), f"{out}/scheduled_events_fact", "ingestion_date")
    write_partitioned_fact(webhook_invitee_fact(clean_invitees, stored_dim), f"{out}/webhook_invitee_fact", "ingestion_date")
    write_partitioned_fact(marketing_spend_fact(clean_spend), f"{out}/marketing_spend_fact", "spend_date")

    bookings_fact = infer_and_register(spark, "scheduled_events_fact", f"{out}/scheduled_events_fact")
    infer_and_register(spark, "webhook_invitee_fact", f"{out}/webhook_invitee_fact")
    spend_stored = infer_and_register(spark, "marketing_spend_fact", f"{out}/marketing_spend_fact")
    return kpis.cost_per_booking(spend_stored, bookings_fact)


def bronze_to_gold_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild every clean table and fact from the raw tables, register them by
    name, and return cost per booking per channel from the stored facts.

    The dimension is validated first, so a repeated event type stops the job
    before any table is written.
    """
    ensure_utc(spark)
    out = out or fresh_dir(spark, "bronze_to_gold_refresh")
    dim = event_type_dim(spark.read.parquet(table_path(root, "event_type_map")))
    return run_pipeline(spark, root, dim, out)


# The KPI views exposed for ad-hoc SQL, each computed from the spend and booking facts.
METRIC_VIEWS = {
    "cost_per_booking": kpis.cost_per_booking,
    "kpi_totals": kpis.kpi_totals,
    "daily_bookings_by_channel": lambda spent, booked: kpis.daily_bookings_by_channel(booked),
    "daily_spend_and_bookings": kpis.daily_spend_and_bookings,
    "weekly_booking_trend": lambda spent, booked: kpis.weekly_booking_trend(booked),
    "booking_heatmap": lambda spent, booked: kpis.booking_heatmap(booked),
    "channel_attribution": lambda spent, booked: kpis.channel_attribution(
        kpis.cost_per_booking(spent, booked), bookings.VALUE_PER_BOOKING
    ),
}


def register_metric_views(views: dict[str, DataFrame]) -> list[str]:
    """Expose each DataFrame as a session view under its name, for ad-hoc SQL."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def metric_views_registration(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Expose the facts and KPI results as named SQL views.

    The facts are stored first, so that a query on a view reads them and not the raw
    tables.  Returns one row per view: its name, whether it is a fact or a KPI, and its
    row count as seen through the view (so every view is exercised once).
    """
    ensure_utc(spark)
    out = out or fresh_dir(spark, "metric_views_registration")
    facts = {
        "scheduled_events_fact": (booking_fact(spark, root), "ingestion_date"),
        "webhook_invitee_fact": (invitee_fact(spark, root), "ingestion_date"),
        "marketing_spend_fact": (spend_fact(spark, root), "spend_date"),
    }
    views = {}
    for name, (fact, by) in facts.items():
        write_partitioned_fact(fact, f"{out}/{name}", by)
        views[name] = spark.read.schema(fact.schema).parquet(f"{out}/{name}").select(fact.columns)
    spent, booked = views["marketing_spend_fact"], views["scheduled_events_fact"]
    views |= {name: job(spent, booked) for name, job in METRIC_VIEWS.items()}
    counts = []
    for name in register_metric_views(views):
        kind = "fact" if name in facts else "kpi"
        counts.append(spark.sql(f"SELECT '{name}' AS view_name, '{kind}' AS kind, count(*) AS row_count FROM `{name}`"))
    return reduce(DataFrame.unionByName, counts)


def catalog_registration(spark: SparkSession, root: str) -> DataFrame:
    """Register each raw table by name with its schema read from the files, and
    report its top-level columns and types (Spark SQL simple type strings)."""
    ensure_utc(spark)
    reports = []
    for name in RAW_TABLES:
        table = infer_and_register(spark, name, table_path(root, name))
        fields = [(name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(table.schema.fields)]
        reports.append(
            spark.createDataFrame(fields, "table_name string, column_name string, position int, data_type string")
        )
    return reduce(DataFrame.unionByName, reports)
