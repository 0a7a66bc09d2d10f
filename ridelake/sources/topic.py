"""The event topic: publishing rows as JSON messages and decoding messages back.

Every function here works on batch and streaming DataFrames alike.  On a
cluster the topic is Kafka (``kafka_messages`` / ``publish_kafka``, which need
the spark-sql-kafka package on the classpath); a table of recorded messages
can be replayed through the same decoder with ``message_table_stream``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import jsonwire as J
from ridelake.schemas import BRONZE_DOUBLE_COLUMNS, BRONZE_NAMES
from ridelake.streaming.common import ANY_AGE

MESSAGE_SCHEMA = "topic_name string, part_no int, msg_offset bigint, broker_ts timestamp, message string"


def events_encode(rows: DataFrame, columns: tuple[str, ...] = BRONZE_NAMES) -> DataFrame:
    """One JSON object per row holding every column by name, NULLs written as JSON null.

    Doubles are written in their shortest round-trip form, so decoding gives
    back the identical values.  NaN and the infinities are written as bare
    tokens, which the decoder reads as numbers.  Narrow; no shuffle.
    """
    message = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    doubles = [c for c in columns if c in BRONZE_DOUBLE_COLUMNS]
    # Quotes inside string values are escaped, so an unescaped key can only be a key.
    bare = F.regexp_replace(message, rf'(?<=[{{,])"({"|".join(doubles)})":"(NaN|Infinity|-Infinity)"', r'"$1":$2') if doubles else message
    return rows.select(bare.alias("message"))


def publish_text(messages: DataFrame, path: str) -> None:
    """Write messages as text files, one message per line (batch)."""
    messages.select("message").write.mode("append").text(path)


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str):
    """Publish messages to a Kafka topic (batch write; use writeStream for streams)."""
    (messages.select(F.col("message").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The topic as a stream from the earliest offset; progress lives in the query checkpoint."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", "earliest")
           .option("failOnDataLoss", "true")
           .load())
    return raw.select(F.col("topic").alias("topic_name"), F.col("partition").alias("part_no"),
                      F.col("offset").alias("msg_offset"), F.col("timestamp").alias("broker_ts"),
                      F.col("value").cast("string").alias("message"))


def message_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a Parquet table of recorded topic messages as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def events_decode(messages: DataFrame) -> DataFrame:
    """Keep messages that are exactly one JSON object and lift the id, type and time.

    Malformed messages are skipped, never fatal.  event_id, event_type and
    timestamp are the JSON string values of those keys (NULL when absent, null
    or not a string).  Re-sent copies are distinct records and are kept.
    """
    keys = ("event_id", "event_type", "timestamp")
    keep = ("part_no", "msg_offset", "broker_ts", "message")
    rows = J.object_rows(messages, J.strip_ws(F.col("message")), keys, keep)
    return rows.select(*keep, *[J.as_string_only(F.col("_o")[k]).alias(k) for k in keys])


def event_payloads(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``payload`` of each accepted message, without surrounding white space, after the columns in ``keep``."""
    rows = J.object_rows(messages, J.strip_ws(F.col("message")), ("_",), keep)
    return rows.select(*keep, F.col("_t").alias("payload"))


def decode_driver_ratings(messages: DataFrame) -> DataFrame:
    """Accepted messages with driver_id (JSON string) and driver_rating (JSON number)."""
    rows = J.object_rows(messages, J.strip_ws(F.col("message")), ("driver_id", "driver_rating"), ("broker_ts",))
    return rows.select("broker_ts", J.as_string_only(F.col("_o.driver_id")).alias("driver_id"),
                       J.as_number_only(F.col("_o.driver_rating")).alias("driver_rating"))
