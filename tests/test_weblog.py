import json

from pyspark.sql import functions as F

from conftest import assert_matches_sql, rows_of
from quarry.functions import weblog as W
from quarry.plans import weblog


def test_batch_jobs_match_sql(spark, sf_dir, duck):
    cases = {
        weblog.run_top_error_ips: weblog.TOP_ERROR_IPS_SQL,
        weblog.run_top_endpoints: weblog.TOP_ENDPOINTS_SQL,
        weblog.run_top_methods: weblog.TOP_METHODS_SQL,
        weblog.run_unique_ips_exact_per_day: weblog.UNIQUE_IPS_EXACT_PER_DAY_SQL,
        weblog.run_loose_4xx_lines: weblog.LOOSE_4XX_LINES_SQL,
        weblog.run_geo_lookup: weblog.GEO_LOOKUP_SQL,
        weblog.run_errors_by_country_day: weblog.ERRORS_BY_COUNTRY_DAY_SQL,
        weblog.run_status_class_by_day: weblog.STATUS_CLASS_BY_DAY_SQL,
        weblog.run_late_messages_by_day: weblog.LATE_MESSAGES_BY_DAY_SQL,
    }
    for job, sql in cases.items():
        assert_matches_sql(job(spark, sf_dir), duck, sql)


def test_log_line_fields(spark):
    # Made-up log lines for the test: a 200 response of 404 bytes, a bad value, a bare line.
    line = '1.2.3.4 - - [x] "GET /a.js HTTP/1.1" 200 404 "-"'
    values = [
        (json.dumps({"@timestamp": "2026-03-01T01:00:00+01:00", "message": line}),),
        ('{"@timestamp": "2026-03-01T0',),
        (line,),
        (None,),
    ]
    df = spark.createDataFrame(values, "value string").select(W.decode_log_message(F.col("value")).alias("m"))
    out = df.select(
        F.col("m.event_time").cast("string"),
        W.status_code(F.col("m.message")),
        W.method(F.col("m.message")),
        W.endpoint(F.col("m.message")),
        F.col("m.message").rlike(W.LOOSE_4XX),
    ).collect()
    assert tuple(out[0]) == ("2026-03-01 00:00:00", 200, "GET", "", True)
    for row in out[1:]:
        assert tuple(row) == (None, None, None, None, None)


def test_errors_by_country_day_totals(spark, sf_dir):
    by_country = weblog.run_errors_by_country_day(spark, sf_dir)
    total = by_country.agg(F.sum("error_count")).first()[0]
    parsed = weblog.run_parse_messages(spark, sf_dir)
    expect = parsed.where(F.col("event_time").isNotNull() & (F.col("status") >= 400) & (F.col("status") < 500)).count()
    assert total == expect
    assert rows_of(by_country.groupBy("day", "country_name").count().where("count > 1")) == []
