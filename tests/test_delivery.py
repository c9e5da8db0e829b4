"""Message identity, posting, page parsing and statistics in cases that small tables don't show.
All messages, pages and responses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid

import numpy as np
import pytest
from quarry.sources import http

KAFKA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_posting_loses_no_record(spark, tmp_path):
    def fails_once(method, url, body, timeout):
        name = tmp_path / str(abs(hash(body)))
        if not name.exists():
            name.write_bytes(b"")
            raise ConnectionError("made-up failure")
        name.write_bytes(body)
        return 200, ""

    http.post_json(spark.range(20), "http://sink.example", fails_once, backoff=(0, 0))
    assert sorted(int(p.read_bytes()[7:-1]) for p in tmp_path.iterdir()) == list(range(20))
    with pytest.raises(Exception, match="failed 2 times"):
        http.post_json(spark.range(1), "http://sink.example", lambda *a: (500, ""), attempts=2, backoff=(0, 0))
