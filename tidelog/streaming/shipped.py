"""Streaming job over lines shipped by collection agents, already tagged with an alias.

Each micro-batch is handled in ``foreachBatch`` with ordinary DataFrame
operations, and everything it writes lives under ``<out>/<table>/epoch=<id>``:

* repeated ``shipped_id``\\s within the batch keep their earliest copy, and
  ids already taken by an earlier epoch are dropped (anti-join against the
  ``ids`` table);
* aliases without a valid rule, and lines with time errors, go to
  ``rejects``;
* messages are numbered per stream after the positions the previous epoch
  left (or the given start), in ``shipped_id, body_index`` order, with the
  chunked numbering of :mod:`tidelog.operators.sequence`;
* time fixing carries each stream's running maxima in the same positions
  table; batches of at most ``max_size`` messages are cut from the messages
  not yet published.

An epoch reads only what earlier epochs wrote and overwrites its own folders,
and ``positions`` is written last.  So a replayed epoch (after a failure, or a
restart from the checkpoint) writes exactly what it wrote before: no row is
lost, repeated or renumbered.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timestamps import nanos_of, ts_from_nanos
from tidelog.operators import sequence as seq_ops
from tidelog.operators.messages import MESSAGE_COLUMNS, explode_bodies
from tidelog.operators.parse import UNKNOWN_ALIAS, parse_lines, split_rejects
from tidelog.operators.rules import load_rules
from tidelog.operators.sizing import broadcast_if_small

STREAM = ["book", "session_alias"]
#: Marks rows that carry no line and only keep micro-batches coming.
TICK = "_tick"
PENDING_SCHEMA = "book string, session_alias string, sequence long, ts_ns long, taken_ms long"
POSITION_COLUMNS = ["session_alias", "last_sequence", "last_ts_ns", "last_body", "max_ts_ns", "max_v"]


@dataclass
class ShippedStreamJob:
    """Settings and state locations of one shipped-line stream.

    ``start`` (``session_alias, start``) gives the number before each
    stream's first message on the very first epoch; ``step_ns`` switches on
    time fixing; ``max_size`` and ``max_delay_s`` switch on batch cutting.
    """

    rules_df: DataFrame
    out_dir: str
    book: str = "desk_book"
    start: DataFrame | None = None
    step_ns: int | None = None
    max_size: int | None = None
    max_delay_s: float = 5.0

    def __post_init__(self):
        self.rules = load_rules(self.rules_df)
        self.out_dir = self.out_dir.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.out_dir}/{table}"

    def _earlier(self, spark: SparkSession, table: str, epoch: int) -> DataFrame | None:
        try:
            df = spark.read.parquet(self.path(table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # the table has no epoch yet
        return df.where(F.col("epoch") < epoch)

    def _write(self, df: DataFrame, table: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(table)}/epoch={epoch}")

    def _previous_positions(self, spark: SparkSession, epoch: int) -> DataFrame | None:
        earlier = self._earlier(spark, "positions", epoch)
        if earlier is None:
            return None
        latest = earlier.groupBy("session_alias").agg(F.max("epoch").alias("epoch"))
        return earlier.join(latest, ["session_alias", "epoch"]).drop("epoch")

    def process(self, batch: DataFrame, epoch: int) -> None:
        """Handle one micro-batch (the ``foreachBatch`` function)."""
        spark = batch.sparkSession
        if TICK in batch.columns:
            batch = batch.where(~F.col(TICK)).drop(TICK)
        first = batch.groupBy("shipped_id").agg(
            F.min_by(F.struct("session_alias", "received_at", "line"), "received_at").alias("_r")
        ).select("shipped_id", "_r.*")
        seen = self._earlier(spark, "ids", epoch)
        if seen is not None:
            first = first.join(seen.select("shipped_id"), "shipped_id", "left_anti")
        aliases = [r.alias for r in self.rules]
        known = F.coalesce(F.col("session_alias").isin(aliases), F.lit(False)) if aliases else F.lit(False)
        unknown = first.where(~known).select(
            F.lit(None).cast("string").alias("file_name"),
            F.col("shipped_id").alias("line_pos"),
            "session_alias",
            "line",
            F.lit(UNKNOWN_ALIAS).alias("error_kind"),
            F.concat(F.lit("no rule for alias "), F.coalesce(F.col("session_alias"), F.lit("null"))).alias("error"),
        )
        tagged = first.where(known).select(
            F.lit(None).cast("string").alias("file_name"),
            F.col("shipped_id").alias("line_pos"),
            "session_alias",
            "line",
            (nanos_of("received_at")).alias("_received_ns"),
        )
        parsed = parse_lines(tagged, self.rules)
        good, bad = split_rejects(parsed)
        rejects = unknown.unionByName(bad.select(*unknown.columns))

        previous = self._previous_positions(spark, epoch)
        if previous is not None:
            start = previous.select("session_alias", F.col("last_sequence").alias("start"))
            if self.start is not None:  # streams without a position yet
                start = start.unionByName(self.start.join(start, "session_alias", "left_anti").select("session_alias", "start"))
        else:
            start = self.start
        msgs = explode_bodies(good).select(
            F.lit(self.book).alias("book"),
            "session_alias",
            "direction",
            F.coalesce(F.col("ts_ns"), F.col("_received_ns")).alias("ts_ns"),
            "body",
            F.col("raw_ts").alias("log_timestamp"),
            "file_name",
            "line_pos",
            "body_index",
        )
        numbered = seq_ops.assign_sequence(
            msgs, ["session_alias"], [], [], ["line_pos", "body_index"], "line_pos", start=start
        ).withColumn("ts", ts_from_nanos("ts_ns"))
        numbered = numbered.select(*MESSAGE_COLUMNS)
        self._write(numbered, "messages", epoch)
        self._write(rejects, "rejects", epoch)
        written = spark.read.parquet(f"{self.path('messages')}/epoch={epoch}")

        if self.step_ns is not None:
            self._write(self._fixed(written, previous), "fixed", epoch)
        if self.max_size is not None:
            self._cut_batches(spark, written, epoch)
        self._write(first.select("shipped_id"), "ids", epoch)
        self._write(self._positions(written, previous), "positions", epoch)

    def _fixed(self, written: DataFrame, previous: DataFrame | None) -> DataFrame:
        step = int(self.step_ns)
        placed = written.select(*STREAM, "sequence", "ts_ns").withColumn("_place", F.col("sequence") - 1)
        carry = None
        if previous is not None:
            carry = previous.select(
                "session_alias", F.col("max_ts_ns").alias("carry_max_ts"), F.col("max_v").alias("carry_max_v")
            )
        fixed = seq_ops.fix_timestamps(placed, ["session_alias"], "_place", step_ns=step, carry=carry)
        return fixed.select(*STREAM, "sequence", "ts_ns", "regressed", "fixed_ts_ns")

    def _positions(self, written: DataFrame, previous: DataFrame | None) -> DataFrame:
        step = int(self.step_ns or 0)
        last = F.max_by(F.struct("ts_ns", "body"), "sequence")
        now = written.groupBy("session_alias").agg(
            F.max("sequence").alias("last_sequence"),
            last.alias("_last"),
            F.max("ts_ns").alias("max_ts_ns"),
            F.max(F.col("ts_ns") - F.lit(step) * (F.col("sequence") - 1)).alias("max_v"),
        ).select(
            "session_alias", "last_sequence", F.col("_last.ts_ns").alias("last_ts_ns"),
            F.coalesce(F.col("_last.body"), F.lit("")).alias("last_body"), "max_ts_ns", "max_v",
        )
        if previous is None:
            return now
        prev = previous.select(*POSITION_COLUMNS)
        merged = prev.join(now.select(*[F.col(c).alias("n_" + c) for c in POSITION_COLUMNS]),
                           prev.session_alias == F.col("n_session_alias"), "full")
        has_new = F.col("n_session_alias").isNotNull()
        return merged.select(
            F.coalesce("n_session_alias", "session_alias").alias("session_alias"),
            *[F.when(has_new, F.col("n_" + c)).otherwise(F.col(c)).alias(c) for c in ("last_sequence", "last_ts_ns", "last_body")],
            F.greatest("max_ts_ns", "n_max_ts_ns").alias("max_ts_ns"),
            F.greatest("max_v", "n_max_v").alias("max_v"),
        )

    def _pending(self, spark: SparkSession, epoch: int) -> DataFrame | None:
        """Messages that the epoch left unpublished; None if it did not run."""
        try:
            return spark.read.schema(PENDING_SCHEMA).parquet(f"{self.path('pending')}/epoch={epoch}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _cut_batches(self, spark: SparkSession, written: DataFrame, epoch: int, flush: bool = False) -> None:
        """Publish full batches, and partial ones whose oldest message waited too long.

        The wait is measured by the clock, from the micro-batch that took a
        message in, so a stream that went quiet is published on time as well.
        """
        now = int(time.time() * 1000)
        cols = [*STREAM, "sequence", "ts_ns", "taken_ms"]
        todo = written.withColumn("taken_ms", F.lit(now).cast("long")).select(*cols)
        pending = self._pending(spark, epoch - 1)
        if pending is not None:
            todo = pending.select(*cols).unionByName(todo)
        low = todo.groupBy(*STREAM).agg(F.min("sequence").alias("_low"))
        size = int(self.max_size)
        cut = todo.join(broadcast_if_small(low), STREAM).withColumn(
            "_slot", F.expr(f"(sequence - _low) div {size}")
        )
        batches = cut.groupBy(*STREAM, "_slot").agg(
            F.min("sequence").alias("first_sequence"),
            F.max("sequence").alias("last_sequence"),
            F.count("*").cast("int").alias("size"),
            F.min("taken_ms").alias("_oldest"),
        )
        due = (F.col("size") >= size) | F.lit(flush) | (F.col("_oldest") <= F.lit(now - int(self.max_delay_s * 1000)))
        emitted = batches.where(due).select(
            "book", F.col("session_alias").alias("session_group"), "first_sequence", "last_sequence", "size"
        )
        self._write(emitted, "batches", epoch)
        held = batches.where(~due).select(*STREAM, "first_sequence", "last_sequence")
        rest = cut.join(held, STREAM).where(
            (F.col("sequence") >= F.col("first_sequence")) & (F.col("sequence") <= F.col("last_sequence"))
        ).select(*cols)
        self._write(rest, "pending", epoch)

    def flush(self, spark: SparkSession) -> None:
        """Publish whatever batches are still waiting, as at shutdown."""
        if self.max_size is None:
            return
        pending = self._earlier(spark, "pending", 1 << 62)
        if pending is None:
            return
        last = pending.agg(F.max("epoch")).first()[0]
        if last is None or self._pending(spark, last + 1) is not None:
            return  # a later epoch left nothing
        final = last + 1
        empty = pending.limit(0).drop("epoch").select(*STREAM, "sequence", "ts_ns")
        self._cut_batches(spark, empty, final, flush=True)


def with_ticks(stream: DataFrame) -> DataFrame:
    """``stream`` with a marked empty row each second, so that waiting batches are looked at when no line arrives."""
    ticks = stream.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load()
    return stream.withColumn(TICK, F.lit(False)).unionByName(ticks.select(F.lit(True).alias(TICK)), allowMissingColumns=True)


def shipped_stream(spark: SparkSession, source: str, schema) -> DataFrame:
    """Shipped lines as a stream from Parquet files at ``source`` (a folder or glob)."""
    return spark.readStream.schema(schema).parquet(source)


def run_shipped_stream(
    job: ShippedStreamJob, stream: DataFrame, checkpoint: str, *, available_now: bool = True,
    interval: str = "1 second",
):
    """Start the job on a stream: to the end of what is there, or a micro-batch each ``interval`` until stopped."""
    if not available_now and job.max_size is not None:
        stream = with_ticks(stream)
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def messages_table(spark: SparkSession, job: ShippedStreamJob) -> DataFrame:
    """The stream's messages so far, each once (later epochs never repeat ids)."""
    return spark.read.parquet(job.path("messages")).select(*MESSAGE_COLUMNS)
