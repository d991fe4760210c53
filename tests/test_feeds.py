"""Folders of raw files: both spend layouts, indented documents, damaged files; and the request log."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from slotmetrics.plans.ingest import webhook_log_replay


def _write(root: str, path: str, text: str) -> None:
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w", encoding="utf-8") as handle:
        handle.write(text)


RECORDS = [{"date": "2025-03-01", "channel": " fb ", "spend": "1,204.50"}, {"date": "", "channel": None, "spend": "7"}, {"date": "", "channel": None, "spend": "7"}]


# Made-up deliveries in the form the endpoint stores.
BODY = {"event": "invitee.created", "created_at": "2025-03-01T10:00:00Z", "payload": {"email": "a@x", "scheduled_event": {"uri": "ev1", "event_type": "t1"}}}


def test_replay_keeps_bodies_of_any_kind(spark, scratch):
    bodies = [json.dumps(BODY, indent=2), json.dumps([BODY]), '"text"', "17", "true", " null ", None, "", '{"event": "caf\\u00e9", "more": [1]}', '{"payload": "text", "created_at": "soon"}', "{oops"]
    rows = [(f"r{i}", dt.datetime(2025, 3, 1, 12), None if i % 2 else "POST", body) for i, body in enumerate(bodies)]
    rows += [rows[0], ("get", dt.datetime(2025, 3, 1, 12), "GET", json.dumps(BODY))]
    spark.createDataFrame(rows, "request_id string, received_at timestamp, method string, body string").write.parquet(f"{scratch}/webhook_requests.parquet")
    found = {r.request_id: r for r in webhook_log_replay(spark, scratch).collect()}
    assert sorted(found) == ["r0", "r1", "r2", "r3", "r4", "r8", "r9"]
    assert all(found[f"r{i}"].body == body for i, body in enumerate(bodies) if f"r{i}" in found)
    assert (found["r0"].event_id, found["r0"].invitee_email, found["r0"].webhook_created_at) == ("ev1", "a@x", dt.datetime(2025, 3, 1, 10))
    assert found["r8"].webhook_event == "café"
    for key in ("r1", "r2", "r3", "r4", "r9"):
        assert set(found[key][3:]) == {None}
