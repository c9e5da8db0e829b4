"""Column expressions for web-server log messages.

Messages are JSON objects ``{"@timestamp": ISO-8601 text, "message": combined log line, ...}``.
Everything here is a built-in expression, so it runs inside whole-stage code generation and
works unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared schema of a log message: the two fields the jobs read.
LOG_MESSAGE_SCHEMA = "`@timestamp` STRING, message STRING"

# Patterns over the combined access-log line.
LEADING_IP = r"^(\d+\.\d+\.\d+\.\d+)"  # client address at the start of the line
ANY_IP = r"(\d+\.\d+\.\d+\.\d+)"  # first dotted quad anywhere (may hit a browser version)
STATUS = r"\" (\d{3}) "  # status code after the quoted request
ENDPOINT = r"\"[A-Z]+\s(/[\w/-]*)\sHTTP"  # request path made of word characters, '/' and '-'
METHOD = r"\"([^\s]+) [^\s]+ HTTP"  # any token before the path
LOOSE_4XX = r"\s4[0-9][0-9]\s"  # loose error pattern; also matches a 400-499 byte count

# An ISO-8601 text that carries its own zone (Z or an offset).
_HAS_ZONE = r"(Z|z|[+-]\d{2}(:?\d{2})?)$"


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; text without a zone is taken as UTC; bad text gives NULL."""
    with_zone = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(with_zone)


def decode_log_message(value: Column) -> Column:
    """Decode a message value into ``struct(event_time timestamp, message string)``.

    A NULL, non-JSON or truncated value gives NULL in both fields; a missing or NULL
    ``@timestamp`` gives a NULL event time.
    """
    parsed = F.from_json(value, LOG_MESSAGE_SCHEMA)
    return F.struct(
        parse_instant(parsed["@timestamp"]).alias("event_time"),
        parsed["message"].alias("message"),
    )


def extract_or_empty(message: Column, pattern: str) -> Column:
    """First capture group of ``pattern``: ``""`` when the text does not match, NULL for NULL."""
    return F.regexp_extract(message, pattern, 1)


def client_ip(message: Column) -> Column:
    return extract_or_empty(message, LEADING_IP)


def first_ip(message: Column) -> Column:
    return extract_or_empty(message, ANY_IP)


def status_code(message: Column) -> Column:
    """The status as an integer; NULL without a match."""
    return F.nullif(extract_or_empty(message, STATUS), F.lit("")).try_cast("int")


def endpoint(message: Column) -> Column:
    return extract_or_empty(message, ENDPOINT)


def method(message: Column) -> Column:
    return extract_or_empty(message, METHOD)


def is_client_error(status: Column) -> Column:
    """True for 400 <= status < 500; NULL status is not an error."""
    return F.coalesce((status >= 400) & (status < 500), F.lit(False))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
