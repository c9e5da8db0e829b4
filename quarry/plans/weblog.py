"""Web-server log analytics over the log topic's messages.

Every transform takes a DataFrame of raw messages (``msg_id, received_at, value``), batch
or streaming, and returns a DataFrame; the streaming jobs in :mod:`quarry.streaming.weblog`
reuse them unchanged. Parsing is built-in regular expressions only, so the whole chain stays
in generated code.

Skew: one scanner client sends about a tenth of all rows. Every count here is a grouped
aggregate with map-side partial aggregation, so that client costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions import weblog as W
from quarry.functions.json import is_object
from quarry.operators.lookups import geo_lookup
from quarry.operators.relational import union_all
from quarry.runtime import materialize, read_table, scratch_path
from quarry.sources.files import list_objects


def parse_messages(messages: DataFrame) -> DataFrame:
    """One parsed row per message: ``msg_id, received_at, event_time, message, ip, method,
    endpoint, status``. Repeated deliveries stay separate rows."""
    decoded = messages.select("msg_id", "received_at", W.decode_log_message(F.col("value")).alias("_m"))
    message = F.col("_m.message")
    return decoded.select(
        "msg_id",
        "received_at",
        F.col("_m.event_time").alias("event_time"),
        message.alias("message"),
        W.client_ip(message).alias("ip"),
        W.method(message).alias("method"),
        W.endpoint(message).alias("endpoint"),
        W.status_code(message).alias("status"),
    )


def _joined_visits(visits: DataFrame, by: list[str], gap_s: int) -> DataFrame:
    """Visits of the same ``by`` joined where at most ``gap_s`` seconds lie between them."""
    in_time = Window.partitionBy(*by).orderBy("session_start")
    idle = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_time))
    numbered = visits.withColumn("_new", F.coalesce(idle > gap_s * 1_000_000, F.lit(True)).cast("int"))
    return numbered.withColumn("_visit", F.sum("_new").over(in_time)).groupBy(*by, "_visit").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"),
    ).drop("_visit")


def _requests(messages: DataFrame) -> DataFrame:
    """``client, time, message`` of each request once, however often its message was delivered."""
    decoded = messages.where(is_object(F.col("value"))).select(
        W.decode_log_message(F.col("value")).alias("_m"), F.sha2("value", 256).alias("_digest"))
    message, time = F.col("_m.message"), F.col("_m.event_time")
    return decoded.where(message.isNotNull() & time.isNotNull()).select(
        "_digest", F.substring_index(message, " ", 1).alias("client"), time.alias("time"), message.alias("message"))


def _visits(requests: DataFrame, gap_s: int) -> DataFrame:
    """Requests (with ``_error``) joined to visits."""
    moments = requests.groupBy("client", F.col("time").alias("session_start")).agg(F.count("*").alias("requests"), F.count_if("_error").alias("errors"))
    moments = moments.withColumns({"session_end": F.col("session_start"), "_hour": _hour("session_start")})
    visits = _joined_visits(moments, ["client", "_hour"], gap_s).drop("_hour")
    return _joined_visits(visits, ["client"], gap_s)


def _hour(time: str) -> Column:
    return F.floor(F.unix_micros(time) / 3_600_000_000)


def weblog_sessions(messages: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Visits of each client: a request at most ``gap_s`` seconds after the previous one belongs to the same visit.

    A message delivered again counts once. Requests are first joined within each hour of a client
    and the few visits of its hours then with each other, so a busy client is never one task's work."""
    found = _requests(messages).select("_digest", "client", "time", W.is_client_error(W.status_code(F.col("message"))).alias("_error"))
    return _visits(found.distinct(), gap_s)


def visitor_paths(messages: DataFrame, gap_s: int = 1800) -> DataFrame:
    """How visitors move through the site: ``from_endpoint, to_endpoint, steps, share``.

    Each request of a visit with an endpoint makes a step to the next one; NULL stands for outside, before the first and after
    the last. ``share`` is of all steps from the same endpoint. Requests are paired within each hour of a visit, and the
    last one of an hour with the first one of the next, so that a visit that never ends is no single task's work."""
    requests = materialize(_requests(messages).dropDuplicates(["_digest"]), messages.sparkSession, "weblog-requests")
    visits = _visits(requests.withColumn("_error", F.lit(False)), gap_s)
    hours = visits.select("client", "session_start", "session_end", F.explode(F.sequence(_hour("session_start"), _hour("session_end"))).alias("hour"))
    pages = requests.select("client", "time", _hour("time").alias("hour"), W.endpoint(F.col("message")).alias("endpoint")).where("endpoint <> ''")
    placed = pages.join(hours, ["client", "hour"]).where("time BETWEEN session_start AND session_end")

    visit = ["client", "session_start"]
    following = F.lead("endpoint").over(Window.partitionBy(*visit, "hour").orderBy("time", "endpoint"))
    inner = placed.withColumn("next", following).where("next IS NOT NULL").select("endpoint", "next")
    moment = F.struct("time", "endpoint")
    ends = placed.groupBy(*visit, "hour").agg(F.min(moment)["endpoint"].alias("first"), F.max(moment)["endpoint"].alias("last"))
    in_order = Window.partitionBy(*visit).orderBy("hour")
    ends = ends.withColumns({"before": F.lag("last").over(in_order), "after": F.lead("first").over(in_order)})
    # Each hour is entered from the one before it or from outside; the last one is also left.
    outer = ends.select(F.inline(F.array(F.struct(F.col("before").alias("endpoint"), F.col("first").alias("next"), F.lit(True).alias("taken")),
                                         F.struct(F.col("last").alias("endpoint"), F.lit(None).cast("string").alias("next"), F.col("after").isNull().alias("taken")))))
    steps = inner.unionByName(outer.where("taken").drop("taken")).groupBy(F.col("endpoint").alias("from_endpoint"), F.col("next").alias("to_endpoint")).agg(F.count("*").alias("steps"))
    return steps.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_endpoint")))


def top_error_ips(messages: DataFrame, k: int = 10) -> DataFrame:
    """Client IPs with the most 4xx responses, descending, ties by ip."""
    decoded = messages.select(W.decode_log_message(F.col("value")).alias("_m"))
    message = F.col("_m.message")
    errors = decoded.where(W.is_client_error(W.status_code(message)))
    counted = errors.groupBy(W.client_ip(message).alias("ip")).agg(F.count(F.lit(1)).alias("error_count"))
    return counted.orderBy(F.desc("error_count"), F.asc("ip")).limit(k)


def _top_field(messages: DataFrame, field, name: str, k: int) -> DataFrame:
    decoded = messages.select(W.decode_log_message(F.col("value"))["message"].alias("message"))
    counted = (
        decoded.where(F.col("message").isNotNull())
        .groupBy(field(F.col("message")).alias(name))
        .agg(F.count(F.lit(1)).alias("request_count"))
    )
    return counted.orderBy(F.desc("request_count"), F.asc(name)).limit(k)


def top_endpoints(messages: DataFrame, k: int = 10) -> DataFrame:
    """Most requested endpoints; a path with '.' or '?' does not match and counts as ''."""
    return _top_field(messages, W.endpoint, "endpoint", k)


def top_methods(messages: DataFrame, k: int = 10) -> DataFrame:
    """Most used request methods (any token in the method position)."""
    return _top_field(messages, W.method, "method", k)


def errors_per_window(messages: DataFrame, size: str = "24 hours", watermark: str | None = "24 hours") -> DataFrame:
    """4xx responses per tumbling event-time window.

    With ``watermark`` (streams), rows later than the watermark may be dropped and old
    windows leave the state store; on a batch DataFrame the watermark is a no-op.
    """
    decoded = messages.select(W.decode_log_message(F.col("value")).alias("_m")).select("_m.*")
    errors = decoded.where(F.col("event_time").isNotNull() & W.is_client_error(W.status_code(F.col("message"))))
    if watermark:
        errors = errors.withWatermark("event_time", watermark)
    counted = errors.groupBy(F.window("event_time", size).alias("w")).agg(F.count(F.lit(1)).alias("error_count"))
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "error_count"
    )


def unique_ips_per_window(messages: DataFrame, size: str = "24 hours", rsd: float = 0.05) -> DataFrame:
    """Approximate distinct client addresses per tumbling event-time window (HyperLogLog++).

    No watermark: late rows always count, at the price of keeping every window's sketch.
    """
    decoded = messages.select(W.decode_log_message(F.col("value")).alias("_m")).select("_m.*")
    rows = decoded.where(F.col("event_time").isNotNull() & F.col("message").isNotNull())
    counted = rows.groupBy(F.window("event_time", size).alias("w")).agg(
        F.approx_count_distinct(W.first_ip(F.col("message")), rsd).alias("unique_ips")
    )
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "unique_ips")


def unique_ips_exact_per_day(messages: DataFrame) -> DataFrame:
    """Exact distinct client addresses per UTC day of event time (batch).

    Distinct (day, ip) pairs are formed first (one shuffle on the pair, which spreads a hot
    client over days), then counted per day.
    """
    decoded = messages.select(W.decode_log_message(F.col("value")).alias("_m")).select("_m.*")
    rows = decoded.where(F.col("event_time").isNotNull() & F.col("message").isNotNull())
    pairs = rows.select(W.utc_day(F.col("event_time")).alias("day"), W.first_ip(F.col("message")).alias("ip")).distinct()
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("unique_ips"))


def loose_4xx_lines(messages: DataFrame) -> DataFrame:
    """Lines matching the loose ``\\s4xx\\s`` pattern, with the parsed status beside each.

    A 200 response of 400-499 bytes matches the loose pattern: the status column shows it.
    """
    decoded = messages.select("msg_id", W.decode_log_message(F.col("value"))["message"].alias("message"))
    hits = decoded.where(F.col("message").rlike(W.LOOSE_4XX))
    return hits.select("msg_id", "message", W.status_code(F.col("message")).alias("status"))


def geo_lookup_ips(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every distinct non-empty client address of the log, resolved through the range table."""
    decoded = messages.select(W.decode_log_message(F.col("value"))["message"].alias("message"))
    ips = decoded.select(W.client_ip(F.col("message")).alias("ip")).where(F.col("ip") != "").distinct()
    return geo_lookup(ips, "ip", ranges).select(
        "ip", "country_name", "region_name", "city_name", "latitude", "longitude"
    )


def errors_by_country_day(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """4xx responses per UTC day and client country.

    Errors are first counted per (day, ip) with partial aggregation, so the hot scanner is one
    row per day before the range join. Those aggregated rows go through the (broadcast) range
    join directly: one scan of the log, no shuffle join.
    """
    decoded = messages.select(W.decode_log_message(F.col("value")).alias("_m")).select("_m.*")
    errors = decoded.where(
        F.col("event_time").isNotNull() & W.is_client_error(W.status_code(F.col("message")))
    )
    per_ip = errors.groupBy(
        W.utc_day(F.col("event_time")).alias("day"), W.client_ip(F.col("message")).alias("ip")
    ).agg(F.count(F.lit(1)).alias("n"))
    placed = geo_lookup(per_ip, "ip", ranges)
    return placed.groupBy("day", "country_name").agg(F.sum("n").cast("bigint").alias("error_count"))


def status_class_by_day(messages: DataFrame) -> DataFrame:
    """Responses per UTC day of event time and status class ('2xx' ... '5xx', 'other' for a
    status outside 200-599 or none)."""
    decoded = messages.select(W.decode_log_message(F.col("value")).alias("_m")).select("_m.*")
    rows = decoded.where(F.col("event_time").isNotNull() & F.col("message").isNotNull())
    status = W.status_code(F.col("message"))
    klass = F.when((status >= 200) & (status < 600), F.concat((status / 100).cast("int").cast("string"), F.lit("xx")))
    return rows.groupBy(W.utc_day(F.col("event_time")).alias("day"), F.coalesce(klass, F.lit("other")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("responses"))


def late_messages_by_day(messages: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Per UTC day of event time: messages, and those that arrived more than ``lateness_hours``
    after their event time (the rows a watermark of that length may drop)."""
    decoded = messages.select("received_at", W.decode_log_message(F.col("value"))["event_time"].alias("event_time"))
    rows = decoded.where(F.col("event_time").isNotNull())
    late = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_time"))) > F.lit(lateness_hours * 3_600_000_000)
    return rows.groupBy(W.utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late_messages"))


def run_visitor_paths(spark: SparkSession, base: str) -> DataFrame:
    return visitor_paths(_messages(spark, base))


def archive_weblog_days(messages: DataFrame, target: str) -> DataFrame:
    """Write parsed messages to ``target/archive`` by event day and undecodable ones to
    ``target/quarantine`` by day of arrival, and list both: ``(area, day, row_count, object_count,
    total_bytes)``. Running it again replaces the days it writes."""
    spark = messages.sparkSession
    complete = is_object(F.col("value"))
    areas = {
        "archive": parse_messages(messages.where(complete)).withColumn("day", W.utc_day(F.col("event_time"))),
        "quarantine": messages.where(~complete).withColumn("day", W.utc_day(F.col("received_at"))),
    }
    listed = []
    for area, rows in areas.items():
        path = f"{target.rstrip('/')}/{area}"
        # Rebalanced, so that a day has few objects but a busy one is split.
        rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
        counts = spark.read.schema(rows.schema).parquet(path).groupBy("day").agg(F.count("*").alias("row_count"))
        objects = list_objects(spark, path, "*.parquet").groupBy(F.try_to_date(F.regexp_extract("path", "/day=([0-9-]+)/", 1)).alias("_day")).agg(
            F.count("*").alias("object_count"), F.sum("length").alias("total_bytes"))
        listed.append(counts.join(objects, F.col("day").eqNullSafe(F.col("_day"))).select(F.lit(area).alias("area"), "day", "row_count", "object_count", "total_bytes"))
    return union_all(*listed)


# --- jobs over a folder of tables -------------------------------------------------------


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "weblog_messages")


def run_parse_messages(spark: SparkSession, base: str) -> DataFrame:
    return parse_messages(_messages(spark, base))


def run_top_error_ips(spark: SparkSession, base: str) -> DataFrame:
    return top_error_ips(_messages(spark, base))


def run_top_endpoints(spark: SparkSession, base: str) -> DataFrame:
    return top_endpoints(_messages(spark, base))


def run_top_methods(spark: SparkSession, base: str) -> DataFrame:
    return top_methods(_messages(spark, base))


def run_unique_ips_exact_per_day(spark: SparkSession, base: str) -> DataFrame:
    return unique_ips_exact_per_day(_messages(spark, base))


def run_loose_4xx_lines(spark: SparkSession, base: str) -> DataFrame:
    return loose_4xx_lines(_messages(spark, base))


def run_geo_lookup(spark: SparkSession, base: str) -> DataFrame:
    return geo_lookup_ips(_messages(spark, base), read_table(spark, base, "ip_ranges"))


def run_status_class_by_day(spark: SparkSession, base: str) -> DataFrame:
    return status_class_by_day(_messages(spark, base))


def run_late_messages_by_day(spark: SparkSession, base: str) -> DataFrame:
    return late_messages_by_day(_messages(spark, base))


def run_errors_by_country_day(spark: SparkSession, base: str) -> DataFrame:
    return errors_by_country_day(_messages(spark, base), read_table(spark, base, "ip_ranges"))


# Expected results, as DuckDB SQL over the raw message table: what the batch jobs return.

_DUCK_DECODE = """
  WITH m AS (
    SELECT msg_id, received_at,
           CASE WHEN TRY(json_type(value)) = 'OBJECT'
                THEN TRY(json_extract_string(value, '$.message')) END AS message,
           CASE WHEN TRY(json_type(value)) = 'OBJECT'
                THEN TRY(json_extract_string(value, '$."@timestamp"')) END AS ts_text
    FROM weblog_messages),
  p AS (
    SELECT *, TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|z|[+-]\\d{2}(:?\\d{2})?)$') THEN ts_text
                            ELSE ts_text || 'Z' END AS TIMESTAMPTZ) AS event_time,
           TRY_CAST(NULLIF(regexp_extract(message, '" (\\d{3}) ', 1), '') AS INTEGER) AS status
    FROM m)
"""

TOP_ERROR_IPS_SQL = _DUCK_DECODE + """
SELECT ip, error_count FROM (
  SELECT regexp_extract(message, '^(\\d+\\.\\d+\\.\\d+\\.\\d+)', 1) AS ip, COUNT(*) AS error_count
  FROM p WHERE status >= 400 AND status < 500 GROUP BY 1)
ORDER BY error_count DESC, ip ASC LIMIT 10
"""

TOP_ENDPOINTS_SQL = _DUCK_DECODE + """
SELECT endpoint, request_count FROM (
  SELECT regexp_extract(message, '"[A-Z]+\\s(/[\\w/-]*)\\sHTTP', 1) AS endpoint, COUNT(*) AS request_count
  FROM p WHERE message IS NOT NULL GROUP BY 1)
ORDER BY request_count DESC, endpoint ASC LIMIT 10
"""

TOP_METHODS_SQL = _DUCK_DECODE + """
SELECT method, request_count FROM (
  SELECT regexp_extract(message, '"([^\\s]+) [^\\s]+ HTTP', 1) AS method, COUNT(*) AS request_count
  FROM p WHERE message IS NOT NULL GROUP BY 1)
ORDER BY request_count DESC, method ASC LIMIT 10
"""

UNIQUE_IPS_EXACT_PER_DAY_SQL = _DUCK_DECODE + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       COUNT(DISTINCT regexp_extract(message, '(\\d+\\.\\d+\\.\\d+\\.\\d+)', 1)) AS unique_ips
FROM p WHERE event_time IS NOT NULL AND message IS NOT NULL GROUP BY 1
"""

LOOSE_4XX_LINES_SQL = _DUCK_DECODE + """
SELECT msg_id, message, status FROM p WHERE regexp_matches(message, '\\s4[0-9][0-9]\\s')
"""

ERRORS_PER_WINDOW_SQL = _DUCK_DECODE + """
SELECT date_trunc('day', timezone('UTC', event_time)) AS window_start,
       date_trunc('day', timezone('UTC', event_time)) + INTERVAL 1 DAY AS window_end,
       COUNT(*) AS error_count
FROM p WHERE event_time IS NOT NULL AND status >= 400 AND status < 500 GROUP BY 1, 2
"""

WEBLOG_INGEST_SQL = _DUCK_DECODE + """
SELECT msg_id, received_at, event_time, message,
       regexp_extract(message, '^(\\d+\\.\\d+\\.\\d+\\.\\d+)', 1) AS ip,
       regexp_extract(message, '"([^\\s]+) [^\\s]+ HTTP', 1) AS method,
       regexp_extract(message, '"[A-Z]+\\s(/[\\w/-]*)\\sHTTP', 1) AS endpoint, status
FROM p
"""

_OCTET_SQL = "(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_IPV4_SQL = f"^{_OCTET_SQL}\\.{_OCTET_SQL}\\.{_OCTET_SQL}\\.{_OCTET_SQL}$"


def _ip_number_sql(col: str) -> str:
    parts = " + ".join(
        f"TRY_CAST(split_part({col}, '.', {i + 1}) AS BIGINT) * {256 ** (3 - i)}" for i in range(4)
    )
    return f"CASE WHEN regexp_matches({col}, '{_IPV4_SQL}') THEN {parts} END"


_RANGES_SQL = f"""
r AS (SELECT {_ip_number_sql('first_ip')} AS lo, {_ip_number_sql('last_ip')} AS hi, country_name,
             region_name, city_name, latitude, longitude FROM ip_ranges)
"""

GEO_LOOKUP_SQL = _DUCK_DECODE + "," + _RANGES_SQL + f""",
ips AS (SELECT DISTINCT regexp_extract(message, '^(\\d+\\.\\d+\\.\\d+\\.\\d+)', 1) AS ip FROM p),
n AS (SELECT ip, {_ip_number_sql('ip')} AS num FROM ips WHERE ip <> '')
SELECT n.ip, COALESCE(r.country_name, 'Unknown') AS country_name, COALESCE(r.region_name, 'Unknown') AS region_name,
       COALESCE(r.city_name, 'Unknown') AS city_name, COALESCE(r.latitude, 0.0) AS latitude,
       COALESCE(r.longitude, 0.0) AS longitude
FROM n LEFT JOIN r ON n.num BETWEEN r.lo AND r.hi
"""

ERRORS_BY_COUNTRY_DAY_SQL = _DUCK_DECODE + "," + _RANGES_SQL + f""",
e AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
             regexp_extract(message, '^(\\d+\\.\\d+\\.\\d+\\.\\d+)', 1) AS ip
      FROM p WHERE event_time IS NOT NULL AND status >= 400 AND status < 500)
SELECT day, COALESCE(r.country_name, 'Unknown') AS country_name, COUNT(*) AS error_count
FROM e LEFT JOIN r ON {_ip_number_sql('e.ip')} BETWEEN r.lo AND r.hi GROUP BY 1, 2
"""

STATUS_CLASS_BY_DAY_SQL = _DUCK_DECODE + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
       CASE WHEN status >= 200 AND status < 600 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'other' END AS status_class,
       COUNT(*) AS responses
FROM p WHERE event_time IS NOT NULL AND message IS NOT NULL GROUP BY 1, 2
"""

LATE_MESSAGES_BY_DAY_SQL = _DUCK_DECODE + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 24 * 3600000000) AS late_messages
FROM p WHERE event_time IS NOT NULL GROUP BY 1
"""


def run_archive_weblog_days(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return archive_weblog_days(read_table(spark, base, "weblog_messages"), target or scratch_path(spark, "weblog-archive"))


def run_weblog_sessions(spark: SparkSession, base: str) -> DataFrame:
    return weblog_sessions(read_table(spark, base, "weblog_messages"))


WEBLOG_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT value FROM weblog_messages WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'),
m AS (SELECT json_extract_string(value, '$."@timestamp"') AS ts, json_extract_string(value, '$.message') AS message FROM v),
r AS (SELECT split_part(message, ' ', 1) AS client, TRY_CAST(ts AS TIMESTAMPTZ) AS t,
             COALESCE(regexp_extract(message, '" (\\d{3}) ', 1) BETWEEN '400' AND '499', FALSE) AS error
      FROM m WHERE message IS NOT NULL),
n AS (SELECT *, COALESCE(t - lag(t) OVER w > INTERVAL 30 MINUTE, TRUE)::INTEGER AS fresh FROM r WHERE t IS NOT NULL
      WINDOW w AS (PARTITION BY client ORDER BY t)),
s AS (SELECT *, SUM(fresh) OVER (PARTITION BY client ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM n)
SELECT client, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS requests, COUNT(*) FILTER (WHERE error) AS errors
FROM s GROUP BY client, visit
"""

VISITOR_PATHS_SQL = """
WITH v AS (SELECT DISTINCT value FROM weblog_messages WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'),
m AS (SELECT json_extract_string(value, '$."@timestamp"') AS ts, json_extract_string(value, '$.message') AS message FROM v),
r AS (SELECT split_part(message, ' ', 1) AS client, TRY_CAST(ts AS TIMESTAMPTZ) AS t,
             regexp_extract(message, '"[A-Z]+\\s(/[\\w/-]*)\\sHTTP', 1) AS endpoint FROM m WHERE message IS NOT NULL),
n AS (SELECT *, COALESCE(t - lag(t) OVER w > INTERVAL 30 MINUTE, TRUE)::INTEGER AS fresh FROM r WHERE t IS NOT NULL
      WINDOW w AS (PARTITION BY client ORDER BY t)),
s AS (SELECT *, SUM(fresh) OVER (PARTITION BY client ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM n),
p AS (SELECT endpoint, lag(endpoint) OVER w AS before, lead(endpoint) OVER w AS after FROM s WHERE endpoint <> ''
      WINDOW w AS (PARTITION BY client, visit ORDER BY t, endpoint)),
e AS (SELECT before AS from_endpoint, endpoint AS to_endpoint FROM p UNION ALL SELECT endpoint, NULL FROM p WHERE after IS NULL)
SELECT from_endpoint, to_endpoint, COUNT(*) AS steps, COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY from_endpoint) AS share FROM e GROUP BY from_endpoint, to_endpoint
"""
