"""Stream positions: where each (book, alias) stream stands and resumes.

A position is the time, sequence and content of a stream's last message.
``last_positions`` finds each stream's greatest sequence in a partial
(map-side) aggregation over numbers alone, so even a stream holding a third of
all rows is reduced per task before the shuffle; texts are read for those few
messages only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.sizing import broadcast_if_small

STREAM = ["book", "session_alias"]
POSITION_COLUMNS = [*STREAM, "last_ts_ns", "last_sequence", "last_body"]


def last_positions(messages: DataFrame, as_of_ns: int | None = None) -> DataFrame:
    """Per stream, its message with the greatest sequence at or before ``as_of``.

    A null body becomes ``''``.
    """
    if as_of_ns is not None:
        messages = messages.where(F.col("ts_ns") <= F.lit(as_of_ns))
    newest = messages.groupBy(*[F.col(c).alias(f"_{c}") for c in STREAM]).agg(F.max("sequence").alias("last_sequence"))
    same = F.col("sequence").eqNullSafe(F.col("last_sequence"))
    for c in STREAM:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return messages.join(broadcast_if_small(newest), same).groupBy(*STREAM, "last_sequence").agg(
        F.max(F.struct("ts_ns", "body")).alias("_last")
    ).select(
        *STREAM,
        F.col("_last.ts_ns").alias("last_ts_ns"),
        "last_sequence",
        F.coalesce(F.col("_last.body"), F.lit("")).alias("last_body"),
    )


def resume_positions(live: DataFrame, stored: DataFrame) -> DataFrame:
    """The live position of a stream if held, else its stored one.

    ``stored`` is a ``last_positions`` table.  ``source`` tells which, and
    ``next_sequence`` is where numbering continues.
    """
    live = live.select(*POSITION_COLUMNS).dropDuplicates(STREAM).withColumn("source", F.lit("live"))
    stored = stored.select(*POSITION_COLUMNS).withColumn("source", F.lit("stored"))
    kept = stored.join(live.select(*STREAM), STREAM, "left_anti")
    return (
        live.unionByName(kept)
        .withColumn("next_sequence", F.col("last_sequence") + 1)
        .select(*STREAM, "source", "last_ts_ns", "last_sequence", "last_body", "next_sequence")
    )


def stream_starts(resume: DataFrame, book: str) -> DataFrame:
    """``session_alias, start`` of one book: the sequence numbering follows."""
    return resume.where(F.col("book") == F.lit(book)).select(
        "session_alias", F.col("last_sequence").alias("start")
    )
