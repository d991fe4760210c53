"""Spend parsing, the clean-table merge, restatements and rejects on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from slotmetrics.operators.silver import normalize_spend
from slotmetrics.operators.spend import SchemaMismatchError, latest_spend, restatement_audit, stored_days, upsert_spend

RAW = "source_file string, source_pos int, date string, channel string, spend string"

ROWS = [
    ("ads/main/spend_data_2024-03-04.json", 0, "2024-03-04", "facebook", "100"),
    ("ads/main/spend_data_2024-03-04.json", 1, "2024-03-04", "youtube", "40.50"),
    ("ads/main/spend_data_2024-03-04.json", 2, "2024-03-04", "tiktok", "25"),
    ("ads/main/spend_data_2024-03-05.json", 0, "2024-03-04", "facebook", "90"),
    ("ads/main/spend_data_2024-03-05.json", 1, "2024-03-05", "facebook", "55"),
    ("ads/main/spend_data_2024-03-05.json", 2, "2024-03-05", "facebook", "60"),
    ("ads/main/spend_data_2024-03-05.json", 3, "bad", "youtube", "5"),
    ("ads/main/spend_data_2024-03-05.json", 4, "2024-03-05", "youtube", "n/a"),
    ("ads/main/spend_data_2024-03-06.json", 0, "2024-03-06T00:00:00Z", "Facebook ", "1,204.50"),
    ("ads/main/spend_data_2024-03-06.json", 1, "2024-02-30", None, "-35.00"),
    ("ads/main/spend_data_2024-03-06.json", 2, None, "google", ""),
]


def _table(rows):
    return {(r["spend_date"], r["channel"]): r for r in rows}


def test_parsing_rules(spark):
    got = {(r.source_file[-15:-5], r.source_pos): r for r in normalize_spend(spark.createDataFrame(ROWS, RAW)).collect()}
    assert got[("2024-03-06", 0)].spend_date == dt.date(2024, 3, 6)
    assert got[("2024-03-06", 0)].channel == "Facebook "
    assert got[("2024-03-06", 0)].spend is None
    assert got[("2024-03-06", 1)].spend_date is None
    assert got[("2024-03-06", 1)].spend == -35.0
    assert got[("2024-03-05", 3)].spend_date is None
    assert got[("2024-03-05", 4)].spend is None
    assert got[("2024-03-04", 0)].spend == 100.0
    assert got[("2024-03-04", 0)].source_date == dt.date(2024, 3, 4)


def test_newest_report_wins(spark):
    clean = _table(latest_spend(normalize_spend(spark.createDataFrame(ROWS, RAW))).collect())
    assert clean[(dt.date(2024, 3, 4), "facebook")].spend == 90.0
    assert clean[(dt.date(2024, 3, 5), "facebook")].spend == 60.0
    assert clean[(dt.date(2024, 3, 4), "youtube")].spend == 40.5
    assert (None, "youtube") in clean and (None, None) in clean and (None, "google") in clean


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 2, 0, 1]])
def test_upsert_is_independent_of_batching_and_replay(spark, scratch, order):
    files = sorted({r[0] for r in ROWS})
    path = f"{scratch}/clean"
    for i in order:
        batch = spark.createDataFrame([r for r in ROWS if r[0] == files[i]], RAW)
        upsert_spend(normalize_spend(batch), path)
    stored = _table(spark.read.parquet(path).collect())
    expected = _table(latest_spend(normalize_spend(spark.createDataFrame(ROWS, RAW))).collect())
    assert {k: (v.spend, v.source_file, v.source_pos) for k, v in stored.items()} == {
        k: (v.spend, v.source_file, v.source_pos) for k, v in expected.items()
    }


def test_untouched_days_survive(spark, scratch):
    path = f"{scratch}/clean"
    upsert_spend(normalize_spend(spark.createDataFrame(ROWS[:3], RAW)), path)
    upsert_spend(normalize_spend(spark.createDataFrame(ROWS[4:6], RAW)), path)
    days = {r.spend_date for r in spark.read.parquet(path).collect()}
    assert days == {dt.date(2024, 3, 4), dt.date(2024, 3, 5)}


def test_only_touched_days_are_read_back(spark, scratch):
    path = f"{scratch}/clean"
    upsert_spend(normalize_spend(spark.createDataFrame(ROWS, RAW)), path)
    stored = spark.read.parquet(path)
    some = stored_days(stored, [dt.date(2024, 3, 4)])
    assert len(some.inputFiles()) < len(stored.inputFiles()) or "PartitionFilters: [" in some._jdf.queryExecution().toString()
    assert {r.spend_date for r in some.collect()} == {dt.date(2024, 3, 4)}
    assert {r.spend_date for r in stored_days(stored, [None]).collect()} == {None}


def test_empty_batch_writes_nothing(spark, scratch):
    path = f"{scratch}/clean"
    assert upsert_spend(normalize_spend(spark.createDataFrame([], RAW)), path) == 0
    assert not __import__("os").path.exists(path)


def test_stored_table_with_other_columns_is_an_error(spark, scratch):
    path = f"{scratch}/clean"
    spark.createDataFrame([(1, "x")], "a int, b string").write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        upsert_spend(normalize_spend(spark.createDataFrame(ROWS, RAW)), path)
    assert spark.read.parquet(path).collect()[0].b == "x"


def test_restatement_audit(spark):
    audit = _table(restatement_audit(normalize_spend(spark.createDataFrame(ROWS, RAW))).collect())
    fb4 = audit[(dt.date(2024, 3, 4), "facebook")]
    assert (fb4.reports, fb4.first_spend, fb4.final_spend, fb4.change) == (2, 100.0, 90.0, -10.0)
    fb5 = audit[(dt.date(2024, 3, 5), "facebook")]
    assert (fb5.reports, fb5.distinct_values, fb5.first_spend, fb5.final_spend) == (2, 2, 55.0, 60.0)
    assert (dt.date(2024, 3, 4), "youtube") not in audit
