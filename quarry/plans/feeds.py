"""One view of every match over the feeds that report it.

Match results arrive as scraped messages, as landed CSV lines and on fixture pages. Each feed
may repeat or correct a match; its latest row counts. Feeds that disagree are flagged, so that
someone can look at the match before it enters the standings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import bus, pages
from quarry.runtime import read_table

FEEDS = ("message", "line", "page")


def _reports(feed: str, rows: DataFrame, away: str, scores: tuple[str, str], seen: Column, source: str, position: Column) -> DataFrame:
    """Rows with both scores and a valid date, with the order in which the feed gave them."""
    home_goals, away_goals = scores
    return rows.select(
        F.try_to_date(F.col("game_date").cast("string"), "yyyy-MM-dd").alias("game_date"), "home_team", F.col(away).alias("away_team"),
        F.lit(feed).alias("feed"), F.concat(F.col(home_goals).cast("string"), F.lit("-"), F.col(away_goals).cast("string")).alias("score"),
        F.struct(seen.cast("timestamp").alias("seen"), F.col(source).alias("source"), position.cast("int").alias("position")).alias("order"),
    ).where(F.col("game_date").isNotNull() & F.col("score").isNotNull())


def reconcile_match_feeds(messages: DataFrame, fetched: DataFrame, today: dt.date) -> DataFrame:
    """One row for each match found in any feed, with each feed's latest score.

    ``status`` is ``single`` when one feed has the match, ``agree`` when several give one score,
    else ``conflict``. Relative dates of the landed lines count from ``today``."""
    none = F.lit(None)
    times = fetched.groupBy("fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    reports = _reports("message", bus.score_match_stream(messages), "away_team", ("home_score", "away_score"), none, "msg_id", none)
    reports = reports.unionByName(_reports("line", bus.clean_match_csv(messages, today), "visitor_team", ("home_goals", "visitor_goals"), none, "msg_id", none))
    reports = reports.unionByName(_reports("page", pages.extract_fixture_matches(fetched).join(times, "fetch_id"), "away_team", ("home_score", "away_score"),
                                           F.col("fetched_at"), "fetch_id", F.col("match_no")))
    latest = [F.max_by("score", F.when(F.col("feed") == feed, F.col("order"))).alias(f"{feed}_score") for feed in FEEDS]
    found = F.array_compact(F.array(*[f"{feed}_score" for feed in FEEDS]))
    status = F.when(F.size(found) == 1, "single").when(F.size(F.array_distinct(found)) == 1, "agree").otherwise("conflict")
    return reports.groupBy("game_date", "home_team", "away_team").agg(*latest).withColumn("status", status)


def run_reconcile_match_feeds(spark: SparkSession, base: str, today: dt.date) -> DataFrame:
    return reconcile_match_feeds(read_table(spark, base, "bus_messages"), read_table(spark, base, "fetched_pages"), today)
