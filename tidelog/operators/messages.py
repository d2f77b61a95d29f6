"""Parsed lines to messages, and the time rules that apply to messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.timestamps import instant_nanos, ts_from_nanos

# schema of a message table, in column order
MESSAGE_SCHEMA = (
    "book string, session_alias string, direction string, sequence bigint, ts timestamp, ts_ns bigint, "
    "body string, log_timestamp string, file_name string, line_pos bigint, body_index int"
)
MESSAGE_COLUMNS = [
    "book", "session_alias", "direction", "sequence", "ts", "ts_ns",
    "body", "log_timestamp", "file_name", "line_pos", "body_index",
]


def explode_bodies(parsed: DataFrame) -> DataFrame:
    """One row per body; ``body_index`` is its 0-based place in ``bodies``.

    ``posexplode`` drops lines whose bodies are empty or null, so no separate
    filter re-evaluates the extraction.
    """
    cols = [c for c in parsed.columns if c != "bodies"]
    return parsed.select(*cols, F.posexplode("bodies").alias("body_index", "body"))


def to_messages(parsed: DataFrame, book: str) -> DataFrame:
    """Messages of parsed lines, one per body, with ``properties`` and UTF-8 bytes."""
    out = explode_bodies(parsed).withColumn("book", F.lit(book))
    props = F.when(
        F.col("raw_ts").isNotNull(), F.create_map(F.lit("logTimestamp"), F.col("raw_ts"))
    ).otherwise(F.create_map().cast("map<string,string>"))
    return out.select(
        "book", "session_alias", "file_name", "line_pos", "body_index", "direction",
        "ts", "ts_ns", "body", F.encode("body", "UTF-8").alias("body_bytes"), props.alias("properties"),
    )


def default_timestamp(messages: DataFrame, now_ns: int | None = None) -> DataFrame:
    """Fill missing times with ``now``; ``timed`` tells which rows had their own.

    ``now_ns`` defaults to the job start (``current_timestamp()``), the
    ingestion time.
    """
    now = F.lit(now_ns).cast("bigint") if now_ns is not None else F.unix_micros(F.current_timestamp()) * 1000
    return (
        messages.withColumn("timed", F.col("ts_ns").isNotNull())
        .withColumn("ts_ns", F.coalesce(F.col("ts_ns"), now))
        .withColumn("ts", ts_from_nanos("ts_ns"))
    )


def skip_before(messages: DataFrame, bound) -> DataFrame:
    """Drop messages timed strictly before ``bound``; untimed ones pass."""
    b = instant_nanos(bound) if not isinstance(bound, int) else bound
    return messages.where(F.col("ts_ns").isNull() | (F.col("ts_ns") >= F.lit(b)))
