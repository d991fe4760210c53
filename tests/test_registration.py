"""Registering stored files as catalog tables."""

from __future__ import annotations

import uuid

import pytest

from slotmetrics.plans.pipeline import infer_and_register


def test_files_register_again_and_managed_tables_stay(spark, scratch, monkeypatch):
    name = f"t_{uuid.uuid4().hex}"
    spark.range(3).write.parquet(f"{scratch}/a")
    spark.range(5).write.parquet(f"{scratch}/b")
    assert infer_and_register(spark, name, f"{scratch}/a").count() == 3
    assert infer_and_register(spark, name, f"{scratch}/b").count() == 5
    assert spark.read.parquet(f"{scratch}/a").count() == 3
    monkeypatch.setattr(type(spark.catalog), "getTable", lambda *_: type("Table", (), {"tableType": "MANAGED"}))
    with pytest.raises(ValueError):
        infer_and_register(spark, name, f"{scratch}/a")
    monkeypatch.undo()
    assert spark.table(name).count() == 5
