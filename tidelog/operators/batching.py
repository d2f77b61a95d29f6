"""Pack a stream's messages into bounded, ordered batches.

A batch is ``(book, session_group, batch_no)`` with ``batch_no = (sequence -
first) div max_size``, so a group never holds more than ``max_size`` messages
and ``collect_list`` per group stays bounded however large a stream is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.sizing import broadcast_if_small

BATCH_MESSAGE_FIELDS = ["sequence", "direction", "ts_ns", "body", "log_timestamp"]


def batch_messages(messages: DataFrame, max_size: int = 100, first: str | int = "min") -> DataFrame:
    """Batches of each (book, session_alias) stream; session group = alias.

    ``first='min'`` counts batches from the stream's smallest sequence (one
    small per-stream table joined back); an int counts from that sequence.
    """
    if max_size < 1:
        raise ValueError("max_size must be at least 1")
    stream = ["book", "session_alias"]
    if first == "min":
        # one row per stream, reduced map-side; broadcast once counted
        lows = messages.groupBy(*stream).agg(F.min("sequence").alias("_first"))
        numbered = messages.join(broadcast_if_small(lows), stream)
    else:
        numbered = messages.withColumn("_first", F.lit(int(first)).cast("bigint"))
    numbered = numbered.withColumn(
        "batch_no", F.expr(f"(sequence - _first) div {int(max_size)}").cast("bigint")
    )
    item = F.struct(*[F.col(c) for c in BATCH_MESSAGE_FIELDS])
    return (
        numbered.groupBy(F.col("book"), F.col("session_alias").alias("session_group"), "batch_no")
        .agg(
            F.array_sort(F.collect_list(item)).alias("messages"),
            F.min("sequence").alias("first_sequence"),
            F.max("sequence").alias("last_sequence"),
            F.count("*").cast("int").alias("size"),
        )
        .select("book", "session_group", "batch_no", "first_sequence", "last_sequence", "size", "messages")
    )
