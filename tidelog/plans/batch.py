"""The batch job and its variants as (session, input folder) functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timestamps import instant_nanos
from tidelog.operators import batching, positions
from tidelog.operators import errors as err_ops
from tidelog.operators.messages import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from tidelog.operators.parse import parse_lines, split_rejects
from tidelog.operators.routing import route_files
from tidelog.operators.rules import check_rules, load_rules
from tidelog.plans.read_logs import (
    DEFAULT_BOOK, DEFAULT_NOW, REJECT_COLUMNS, read_logs, read_written, run_read_logs, write_table,
)
from tidelog.session import work_dir
from tidelog.sources import tables

RESUME_AS_OF = "2024-03-16T00:00:00Z"


def read_logs_job(spark: SparkSession, folder: str, book: str = DEFAULT_BOOK, now: str = DEFAULT_NOW) -> DataFrame:
    """Every log line as messages of every alias that reads its file, numbered per stream."""
    return read_logs(tables.log_lines(spark, folder), tables.alias_rules(spark, folder), book=book, now=now).messages


def read_logs_written(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job with all its tables written; its messages read back."""
    return written_messages(spark, run_read_logs(
        spark, tables.log_lines(spark, folder), tables.alias_rules(spark, folder), work_dir(spark, "read_logs")))


def written_messages(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(paths["messages"]).select(*MESSAGE_COLUMNS)


def assign_sequence_job(spark: SparkSession, folder: str, book: str = DEFAULT_BOOK) -> DataFrame:
    """Messages numbered after each stream's live position (or from 1)."""
    start = positions.stream_starts(
        tables.live_positions(spark, folder).dropDuplicates(["book", "session_alias"]), book
    )
    return read_logs(
        tables.log_lines(spark, folder), tables.alias_rules(spark, folder), book=book, start=start
    ).messages


def resume_start(spark: SparkSession, folder: str, book: str = DEFAULT_BOOK) -> DataFrame:
    """``session_alias, start``: live position, else stored, of each stream of ``book``."""
    stored = positions.last_positions(tables.stored_messages(spark, folder), instant_nanos(RESUME_AS_OF))
    resume = positions.resume_positions(tables.live_positions(spark, folder), stored)
    return positions.stream_starts(resume, book)


def resume_reading_job(spark: SparkSession, folder: str, book: str = DEFAULT_BOOK) -> DataFrame:
    """New messages numbered after what a running reader or the store already holds."""
    return read_logs(
        tables.log_lines(spark, folder), tables.alias_rules(spark, folder), book=book,
        start=resume_start(spark, folder, book),
    ).messages


def update_positions(stored: DataFrame, new_messages: DataFrame) -> DataFrame:
    """Positions once new messages are added to the stored ones."""
    cols = ["book", "session_alias", "sequence", "ts_ns", "body"]
    both = stored.select(*cols).unionByName(new_messages.select(*cols))
    return positions.last_positions(both, instant_nanos(RESUME_AS_OF))


def update_positions_job(spark: SparkSession, folder: str, book: str = DEFAULT_BOOK) -> DataFrame:
    """Each stream's last message after this run's new messages; both are written, the positions last."""
    out = work_dir(spark, "update_positions")
    new = write_messages(resume_reading_job(spark, folder, book), f"{out}/messages")
    found = update_positions(tables.stored_messages(spark, folder), new)
    write_table(found, f"{out}/positions")
    return read_written(spark, f"{out}/positions", found)


def write_messages(messages: DataFrame, path: str) -> DataFrame:
    """Write messages partitioned by book and alias (overwrite), read back."""
    write_table(messages, path, ["book", "session_alias"])
    return read_written(messages.sparkSession, path, messages.select(*MESSAGE_COLUMNS))


def write_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The batch job's messages published as a partitioned table, written twice."""
    path = work_dir(spark, "write_messages")
    messages = read_logs_job(spark, folder)
    write_messages(messages, path)
    return write_messages(messages, path)


def publish_batches(messages: DataFrame, path: str, max_size: int = 100) -> DataFrame:
    """Pack messages into batches from sequence 1 and write them partitioned."""
    batches = batching.batch_messages(messages, max_size, first=1)
    write_table(batches, path, ["book", "session_group"])
    return read_written(messages.sparkSession, path, batches)


def publish_batches_job(spark: SparkSession, folder: str, max_size: int = 100) -> DataFrame:
    """The batch job's messages as bounded ordered batches, written as the reader publishes."""
    return publish_batches(read_logs_job(spark, folder), work_dir(spark, "publish_batches"), max_size)


def rejects_of(spark: SparkSession, folder: str, mode: str = "quarantine") -> DataFrame:
    rules = load_rules(tables.alias_rules(spark, folder))
    parsed = parse_lines(route_files(tables.log_lines(spark, folder), rules), rules)
    good, rejects = split_rejects(parsed, mode)
    if mode == "fail":
        good.count()
    # repeated lines are dropped among the few rejects, not among all lines
    return rejects.select(*REJECT_COLUMNS).dropDuplicates(["session_alias", "file_name", "line_pos"])


def written_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The rejects written once, for jobs that read them more than once."""
    path, rejects = work_dir(spark, "rejects"), rejects_of(spark, folder)
    write_table(rejects, path)
    return read_written(spark, path, rejects)


def split_rejects_job(spark: SparkSession, folder: str, mode: str = "quarantine") -> DataFrame:
    """Lines that failed parsing, with the kind of failure; good lines go on to the messages table.

    With ``mode`` ``fail`` any such line stops the job.
    """
    paths = run_read_logs(
        spark, tables.log_lines(spark, folder), tables.alias_rules(spark, folder), work_dir(spark, "split_rejects"), reject_mode=mode)
    return spark.read.parquet(paths["rejects"]).select(*REJECT_COLUMNS)


def corrupted_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each damaged (file, alias) with its first bad line."""
    return err_ops.corrupted_sources(rejects_of(spark, folder))


def run_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit events of one batch run."""
    rules_df = tables.alias_rules(spark, folder)
    aliases = [r.alias for r in load_rules(rules_df)]
    rejects = written_rejects(spark, folder)
    corrupted = err_ops.corrupted_sources(rejects)
    return err_ops.run_events(aliases, rejects, check_rules(rules_df), corrupted)


def ingest_lines(spark: SparkSession, lines: DataFrame, rules_df: DataFrame, out_dir: str) -> DataFrame:
    """Run the batch job over lines read from text and return its messages table.

    Lines with bytes that are not UTF-8 are reported as corrupted sources.
    """
    rules = load_rules(rules_df)
    bad = err_ops.invalid_utf8_lines(lines)
    bad = route_files(bad, rules).select("file_name", "session_alias", "line_pos", "error_kind")
    clean = lines.withColumn("line", F.make_valid_utf8("line"))
    return written_messages(spark, run_read_logs(spark, clean, rules_df, out_dir, invalid_utf8=bad))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Per alias and error kind: how many lines were rejected, and in which files."""
    return rejects.groupBy("session_alias", "error_kind").agg(
        F.count("*").alias("rejected_lines"),
        F.countDistinct("file_name").alias("files"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
    )


def reject_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines of a batch run, summed per alias and error kind."""
    return reject_summary(rejects_of(spark, folder))
