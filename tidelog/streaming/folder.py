"""Streaming job over a folder into which finished log files keep arriving.

The file source takes each new file once, at most ``max_files`` per trigger,
and its checkpoint remembers which files were taken, so a restart takes no
file twice.  A trigger first stores the text it took, in one narrow job, to
``<out>/taken/epoch=<id>`` (overwritten on replay).

Stored text then becomes numbered lines and, with rules, messages numbered per
stream after the positions left before.  A stream that waits for files does so in
every trigger.  One that catches up with many files does so for many triggers at
once, as a trigger's few files cost far less to parse than the jobs that do it.
Such a group of triggers is written to ``<out>/<table>/epoch=<first id>`` and
counts once ``finished`` names it; until then it is done again and overwritten.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.timestamps import instant_nanos
from tidelog.operators import errors as err_ops
from tidelog.operators.messages import MESSAGE_COLUMNS
from tidelog.operators.parse import parse_lines, split_rejects
from tidelog.operators.routing import route_files
from tidelog.operators.rules import load_rules
from tidelog.operators.sizing import BROADCAST_ROWS
from tidelog.plans.read_logs import REJECT_COLUMNS, number_messages, unique_parsed
from tidelog.sources.text import decoded_name, number_lines

# a trigger with more files than this looks them up in a Spark job of its own, which takes longer than the files do
LISTED_BY_TASKS = "spark.sql.sources.parallelPartitionDiscovery.threshold"
FILES_LISTED_AT_ONCE = 200


def folder_stream(spark: SparkSession, folder: str, max_files: int | None = 50) -> DataFrame:
    """Text lines of files arriving in ``folder``, with the file's identity."""
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.load(folder).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


@dataclass
class FolderStreamJob:
    """Lines (and, with rules, messages) of each trigger's new files."""

    out_dir: str
    rules_df: DataFrame | None = None
    book: str = "desk_book"
    now: str | int | None = "2024-03-16T00:00:00Z"
    parse_every_s: float = 60.0

    def __post_init__(self):
        self.parsed_at = time.monotonic()
        self.out_dir = self.out_dir.rstrip("/")
        self.rules = load_rules(self.rules_df) if self.rules_df is not None else None

    def path(self, table: str) -> str:
        return f"{self.out_dir}/{table}"

    def _write(self, df: DataFrame, table: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path(table)}/epoch={epoch}")

    def _groups(self, spark: SparkSession) -> tuple[int, int | None]:
        """The last epoch whose text is in the tables, and the first of its group; -1 and None before any."""
        try:
            last = spark.read.parquet(self.path("finished")).agg(F.max(F.struct("last", "epoch"))).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None  # no group has finished yet
        return (last.last, last.epoch) if last else (-1, None)

    def take(self, batch: DataFrame, epoch: int) -> None:
        """Store a trigger's text, with the places that its lines are numbered by."""
        self._write(batch.withColumn("_id", F.monotonically_increasing_id()), "taken", epoch)

    def catch_up(self, batch: DataFrame, epoch: int) -> None:
        """Take a trigger's text; what was taken is parsed every ``parse_every_s`` seconds, the rest by :meth:`parse_taken`."""
        self.take(batch, epoch)
        if time.monotonic() - self.parsed_at > self.parse_every_s:
            self.parse_taken(batch.sparkSession)

    def process(self, batch: DataFrame, epoch: int) -> None:
        """Take a trigger's text and parse it."""
        self.take(batch, epoch)
        self.parse_taken(batch.sparkSession)

    def parse_taken(self, spark: SparkSession) -> None:
        """Turn all text taken since the last group into lines and messages; nothing if there is none."""
        done, group = self._groups(spark)
        try:
            taken = spark.read.parquet(self.path("taken")).where(F.col("epoch") > done)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return  # no file has arrived yet
        splits = taken.groupBy("epoch").agg(F.countDistinct("_path", "_block").alias("splits"))
        first, last, count = splits.agg(F.min("epoch"), F.max("epoch"), F.sum("splits")).first()
        if first is None:
            return
        # a file is whole within its trigger, and ids are unique there
        taken = taken.withColumn("_path", F.concat_ws(":", "epoch", "_path"))
        lines = number_lines(taken, count <= BROADCAST_ROWS).select(decoded_name(F.col("_name")).alias("file_name"), "line_pos", "line")
        if self.rules is not None:  # some logs take far longer to parse than others, so every task gets lines of all
            lines = lines.repartition("file_name", "line_pos")
        self._write(lines, "lines", first)
        if self.rules is not None:
            before = spark.read.parquet(f"{self.path('positions')}/epoch={group}") if group is not None else None
            self._write_messages(spark.read.parquet(f"{self.path('lines')}/epoch={first}"), first, before)
        self._write(spark.range(1).select(F.lit(last).alias("last")), "finished", first)
        self.parsed_at = time.monotonic()

    def _write_messages(self, lines: DataFrame, epoch: int, start: DataFrame | None) -> None:
        bad = route_files(err_ops.invalid_utf8_lines(lines), self.rules).select(
            "file_name", "session_alias", "line_pos", "error_kind"
        )
        clean = lines.withColumn("line", F.make_valid_utf8("line"))
        good, rejects = split_rejects(unique_parsed(parse_lines(route_files(clean, self.rules), self.rules)))
        now_ns = instant_nanos(self.now) if isinstance(self.now, str) else self.now
        self._write(number_messages(good, self.book, now_ns, start, deduplicated=True), "messages", epoch)
        self._write(rejects.select(*REJECT_COLUMNS), "rejects", epoch)
        self._write(err_ops.corrupted_sources(rejects, bad), "corrupted_sources", epoch)
        written = lines.sparkSession.read.parquet(f"{self.path('messages')}/epoch={epoch}")
        now = written.groupBy("session_alias").agg(F.max("sequence").alias("start"))
        if start is not None:
            now = start.join(now.withColumnRenamed("start", "_new"), "session_alias", "full").select(
                "session_alias", F.coalesce("_new", "start").alias("start")
            )
        self._write(now, "positions", epoch)

    def lines_table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("lines")).select("file_name", "line_pos", "line")

    def messages_table(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("messages")).select(*MESSAGE_COLUMNS)


def start_folder_stream(job: FolderStreamJob, stream: DataFrame, checkpoint: str, every: str | None = "5 seconds") -> StreamingQuery:
    """Look for new files at an interval until the returned query is stopped; without one, take those there are and stop."""
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def run_folder_stream(job: FolderStreamJob, stream: DataFrame, checkpoint: str) -> None:
    """Take every file available now, then stop (restart later with the same checkpoint)."""
    writer = stream.writeStream.foreachBatch(job.catch_up).option("checkpointLocation", checkpoint)
    conf, usual = stream.sparkSession.conf, stream.sparkSession.conf.get(LISTED_BY_TASKS)
    conf.set(LISTED_BY_TASKS, str(max(FILES_LISTED_AT_ONCE, int(usual))))  # read anew in every trigger
    try:
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        conf.set(LISTED_BY_TASKS, usual)
    job.parse_taken(stream.sparkSession)
