"""Reports and checks over messages, results and customers. Rows written out here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from quarry.plans import  customers, feeds, weblog


def test_match_feeds_are_reconciled(spark):
    def match(day, home, score):
        return f'{{"game_date": "{day}", "home_team": "{home}", "away_team": "Z", "home_score": {score[0]}, "away_score": {score[1]}}}'

    messages = spark.createDataFrame([
        (1, "matches", match("2026-03-01", "A", (0, 0))), (2, "matches", match("2026-03-01", "A", (2, 1))), (3, "matches", match("2026-03-01", "B", (1, 1))),
        (4, "match-lines", "A,Z,2026-03-01,2,1"), (5, "match-lines", "B,Z,Yesterday,3,1"), (6, "match-lines", "C,Z,soon,1,1"),
    ], "msg_id long, topic string, value string")
    item = ("<div class='full-matches-table mt1e'><ul class='match'></ul></div>")
    pages = spark.createDataFrame([(1, "fixtures", 200, dt.datetime(2026, 3, 2), item)], "fetch_id long, kind string, status int, fetched_at timestamp, body string")
    got = [tuple(r)[1:] for r in feeds.reconcile_match_feeds(messages, pages, dt.date(2026, 3, 2)).orderBy("home_team").collect()]
    assert got == [("A", "Z", "2-1", "2-1", None, "agree"), ("B", "Z", "1-1", "3-1", None, "conflict")]


def test_campaign_response(spark):
    rows = [(i, *(1 if i < c else 0 for c in (0, 1, 2, 4, 4))) for i in range(4)]
    table = spark.createDataFrame(rows, "ID long, " + ", ".join(f"{c} int" for c in customers.ACCEPTED))
    segments = spark.createDataFrame([(0, "low"), (1, "high"), (2, "high")], "ID long, cluster_label string")
    got = {(r["campaign"], r["segment"]): tuple(r)[2:] for r in customers.campaign_response(table, segments).collect()}
    assert got["AcceptedCmp1", "ALL"] == (4, 0, 0.0, None) and got["AcceptedCmp4", "ALL"] == (4, 4, 1.0, 1.0)
    assert got["AcceptedCmp3", "high"] == (2, 1, 0.5, 1.0) and got["AcceptedCmp2", "low"] == (1, 1, 1.0, 4.0)
    assert got["AcceptedCmp2", "Unsegmented"] == (1, 0, 0.0, 0.0) and len(got) == 20


def test_archive_holds_every_message_once(spark, sf_dir, tmp_path):
    messages = spark.read.parquet(f"{sf_dir}/weblog_messages.parquet")
    first, again = ([tuple(r)[:3] for r in weblog.archive_weblog_days(messages, str(tmp_path)).orderBy("area", "day").collect()] for _ in range(2))
    assert first == again and sum(n for *_, n in first) == messages.count()
    undecodable = messages.where(F.json_object_keys("value").isNull())
    assert spark.read.parquet(f"{tmp_path}/quarantine").select(messages.columns).exceptAll(undecodable).count() == 0
