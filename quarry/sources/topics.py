"""Message topics: Kafka sources and sinks, and the encoding of rows as messages.

Encoding and decoding are column expressions kept apart from the transport, so the same job
runs against Kafka in production and against a landing folder of ``(key, value)`` files in
tests. Kafka sinks are at-least-once; consumers are expected to be idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import materialize, scratch_path

#: Micro-batches in which a stream catches up with the files of a folder, at most.
CATCH_UP_BATCHES = 8


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "earliest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` as a stream of messages, with the columns of :func:`decode_records`."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if options:
        reader = reader.options(**options)
    return decode_records(reader.load())


def decode_records(records: DataFrame) -> DataFrame:
    """Messages from a Kafka source's records: ``(msg_id, msg_key, value, topic, partition, offset,
    received_at)``, with key and value decoded as UTF-8. ``msg_id`` is made of topic, partition and
    offset, so it stays the same when a message is read again. The numbers have leading zeros: within a
    partition, ids are in the order of the messages."""
    return records.select(
        F.concat_ws("-", "topic", F.lpad("partition", 10, "0"), F.lpad("offset", 19, "0")).alias("msg_id"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("received_at"),
    )


def read_landed(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message files (Parquet) as they land in a folder: the offline stand-in for a topic.

    By default, each file is a micro-batch, but the files that lie there now make at most CATCH_UP_BATCHES: every
    batch has a price, and stateful jobs carry their state from one to the next."""
    if max_files_per_trigger is None:
        files = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/[!._]*")
        found = files.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(files) or []
        max_files_per_trigger = max(1, -(-len(found) // CATCH_UP_BATCHES))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def json_message(cols: Sequence[str] | None = None, root: str | None = None) -> Column:
    """A JSON object of the named columns (NULL fields kept as JSON null), optionally nested
    under one root key."""
    body = F.struct(*[F.col(c) for c in cols]) if cols else F.struct("*")
    if root:
        body = F.struct(body.alias(root))
    return F.to_json(body, {"ignoreNullFields": "false"})


def csv_field(col: Column) -> Column:
    """One CSV field: NULL as empty; quoted, with inner quotes doubled, when it holds a comma or a quote."""
    text = F.coalesce(col.cast("string"), F.lit(""))
    needs = text.contains(",") | text.contains('"')
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def csv_message(cols: Sequence[str]) -> Column:
    return F.concat_ws(",", *[csv_field(F.col(c)) for c in cols])


def write_topic(df: DataFrame, servers: str, topic: str, key: Column | None = None, value: Column | None = None) -> None:
    """Publish a batch DataFrame, one message per row (``value`` defaults to the row as JSON)."""
    out = df.select(
        (key.cast("string") if key is not None else F.lit(None).cast("string")).alias("key"),
        (value if value is not None else json_message()).alias("value"),
    )
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


Publish = Callable[[DataFrame, int], None]


def to_topic(servers: str, topic: str) -> Publish:
    """Publisher of a stream's batches of ``key`` and ``value`` to a topic, at least once."""
    return lambda messages, batch_id: write_topic(messages, servers, topic, F.col("key"), F.col("value"))


def to_folder(path: str) -> Publish:
    """The same to a folder of Parquet files, for consumers without a broker. A batch that is
    replayed replaces its own messages."""

    def publish(messages: DataFrame, batch_id: int) -> None:
        messages.select("key", "value").write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return publish


def publish_rows(rows: DataFrame, label: str, messages: Callable[[DataFrame], DataFrame], publish: Publish | None = None) -> DataFrame:
    """Store ``rows``, hand their ``messages`` to ``publish`` and return the stored rows.

    What is returned is thus what was sent, even where a column holds the time of processing.
    ``messages`` gives a ``value`` and, if there are keys, a ``key``. Without ``publish`` they go
    to a new folder ``<label>-messages-...`` beside the other intermediate tables."""
    stored = materialize(rows, rows.sparkSession, label)
    own = messages(stored)
    send = publish or to_folder(scratch_path(rows.sparkSession, f"{label}-messages"))
    send(own if "key" in own.columns else own.withColumn("key", F.lit(None).cast("string")), 0)
    return stored


def stream_to_topic(sdf: DataFrame, servers: str, topic: str, checkpoint: str, key: Column | None = None,
                    value: Column | None = None, mode: str = "append"):
    """Publish a streaming DataFrame to a topic with a checkpoint (at-least-once)."""
    out = sdf.select(
        (key.cast("string") if key is not None else F.lit(None).cast("string")).alias("key"),
        (value if value is not None else json_message()).alias("value"),
    )
    return (
        out.writeStream.format("kafka").outputMode(mode).option("kafka.bootstrap.servers", servers)
        .option("topic", topic).option("checkpointLocation", checkpoint).start()
    )
