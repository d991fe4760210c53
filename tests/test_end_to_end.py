"""The jobs that build, register and expose every table, against the single-purpose jobs."""

from __future__ import annotations

import pytest

from compare import _rows, _sort_key
from slotmetrics.plans import bookings, pipeline, realtime
from slotmetrics.plans.inputs import booking_fact, invitee_fact
from slotmetrics.sources.tables import RAW_TABLES, read_table


def _bag(df):
    return sorted(_rows([tuple(r) for r in df.collect()]), key=_sort_key)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_refresh_stores_and_registers_the_facts(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    result = pipeline.bronze_to_gold_refresh(spark, root)
    assert _bag(result) == _bag(bookings.cost_per_booking(spark, root))
    fact = booking_fact(spark, root)
    assert spark.table("scheduled_events_fact").count() == fact.count()
    assert spark.table("webhook_invitee_fact").count() == invitee_fact(spark, root).count()


def test_metric_views_answer_from_stored_facts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    counts = {r.view_name: (r.kind, r.row_count) for r in pipeline.metric_views_registration(spark, root).collect()}
    assert counts["scheduled_events_fact"] == ("fact", booking_fact(spark, root).count())
    assert {name for name, (kind, _) in counts.items() if kind == "kpi"} == set(pipeline.METRIC_VIEWS)
    for name in pipeline.METRIC_VIEWS:
        job = getattr(bookings, name)(spark, root)
        view = spark.sql(f"SELECT * FROM `{name}`")
        assert view.columns == job.columns and counts[name][1] == job.count()
        assert not any("event_pages" in file or "spend_reports" in file for file in view.inputFiles())
    assert _bag(spark.sql("SELECT * FROM channel_attribution")) == _bag(bookings.channel_attribution(spark, root))


def test_catalog_lists_the_columns_of_every_raw_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    listed = {(r.table_name, r.position): (r.column_name, r.data_type) for r in pipeline.catalog_registration(spark, root).collect()}
    wanted = {(t, i + 1): (f.name, f.dataType.simpleString()) for t in RAW_TABLES for i, f in enumerate(read_table(spark, root, t).schema.fields)}
    assert listed == wanted


def test_estimated_leads_are_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r.channel: r[1] for r in realtime.leads_by_channel(spark, root).select("channel", "leads").collect()}
    estimated = {r.channel: r[1] for r in realtime.approx_leads_by_channel(spark, root).collect()}
    assert estimated.keys() == exact.keys()
    assert all(abs(estimated[c] - exact[c]) <= max(1, 0.05 * exact[c]) for c in exact)
