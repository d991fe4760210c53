"""Answering and landing webhook requests, and landing daily spend files."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from slotmetrics.functions import parse_timestamp, spend_as_double, spend_file_name

T = dt.datetime(2025, 3, 1, 23, 59, 59, 123456)

BODY = json.dumps({"event": "invitee.created", "created_at": "2025-03-01T23:59:58Z",
                   "payload": {"email": "pérez@x", "name": "Pérez", "status": "active"}}, indent=2)

# Made-up request log rows covering every method and body case.
REQUESTS = [
    ("r1", T, "GET", None),
    ("r2", T, "PUT", BODY),
    ("r3", T, None, BODY),
    ("r4", T, "POST", "{bad"),
    ("r5", T, "POST", None),
    ("r6", T, "POST", "null"),
    ("r7", T, "post", BODY),
    ("r8", T, "POST", ""),
    ("r9", T, "POST", BODY),
    ("r9", T, "POST", BODY),
]


def test_text_ending_in_a_newline_is_no_time_or_number(spark):
    row = spark.range(1).select(parse_timestamp(F.lit("2025-03-01T00:00:00Z\n")), spend_as_double(F.lit("12.5\n")), spend_as_double(F.lit("12.5")), spend_file_name(F.lit("2025-03-01").cast("date")))
    assert tuple(row.first()) == (None, None, 12.5, "spend_data_2025-02-28.json")


def _write(root, name, records):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        json.dump(records, handle)
