"""Jobs that keep a store of messages going: add new ones, replace a stream, publish lost ones again, clean up."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timestamps import instant_nanos, ts_from_nanos
from tidelog.operators.batching import batch_messages
from tidelog.operators.messages import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from tidelog.operators.parse import parse_lines, split_rejects
from tidelog.operators.positions import STREAM, last_positions, stream_starts
from tidelog.operators.rules import load_rules
from tidelog.operators.sequence import fix_timestamps
from tidelog.operators.sizing import broadcast_if_small
from tidelog.plans.files import finished_runs, read_logs_incremental, stored_progress, write_appended_offsets, write_run
from tidelog.plans.read_logs import (DEFAULT_BOOK, DEFAULT_NOW, REJECT_COLUMNS, number_messages, read_logs, unique_parsed,
                                     write_table)
from tidelog.session import work_dir
from tidelog.sources import tables

STORE_SCHEMA = ("book string, session_alias string, direction string, sequence bigint, ts timestamp, ts_ns bigint, "
                "body string, log_timestamp string")
#: Sequence numbers that are compared with stored batches side by side.
RANGE_PART = 1024


def never_backwards(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages of one book with no time before that of an earlier one of the stream, or of its position."""
    carry = positions.select("session_alias", F.col("last_ts_ns").alias("carry_max_ts"), F.col("last_ts_ns").alias("carry_max_v"))
    fixed = fix_timestamps(messages, ["session_alias"], "sequence", carry=carry).withColumn("ts_ns", F.col("fixed_ts_ns"))
    return fixed.withColumn("ts", ts_from_nanos("ts_ns")).select(*MESSAGE_COLUMNS)


def extend_store(
    spark: SparkSession, folder: str, added: str, *, book: str = DEFAULT_BOOK, now=DEFAULT_NOW, allow_truncate: bool = True,
    drop_empty: bool = True, fix: bool = True,
) -> dict[str, str]:
    """Add the messages of new lines to the store that ``folder`` holds as ``stored_messages``; gives the run's tables.

    Messages go to ``added``, a folder per run; stored ones are left alone.  Every
    stream goes on after its last stored message: with the next number, and with
    ``fix`` never earlier in time.  With ``drop_empty``, empty bodies are left out.

    Positions and, last of all, read progress are written after the messages.
    Without its progress a run doesn't count: its messages are no part of the
    store, and the next call does it again.
    """
    added = added.rstrip("/")
    last = finished_runs(spark, added)
    if last:
        positions, offsets = spark.read.parquet(f"{added}/positions/run={last}"), stored_progress(spark, added, last)
    else:
        positions, offsets = last_positions(tables.stored_messages(spark, folder)), None
    messages, *found = read_logs_incremental(
        spark, folder, offsets=offsets, start=stream_starts(positions, book), book=book, now=now, allow_truncate=allow_truncate,
        drop_empty=drop_empty)
    if fix:
        messages = never_backwards(messages, positions.where(F.col("book") == book))

    def write_positions(paths: dict[str, str]) -> None:
        new = last_positions(spark.read.schema(MESSAGE_SCHEMA).parquet(paths["messages"]))
        write_table(new.unionByName(positions.join(new, STREAM, "left_anti")), f"{added}/positions/run={last + 1}")

    return write_run(spark, added, last + 1, tables.alias_rules(spark, folder), (messages, *found), write_positions)


def extend_store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that one run adds to the stored ones."""
    paths = extend_store(spark, folder, work_dir(spark, "extend_store"))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(paths["messages"]).select(*MESSAGE_COLUMNS)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """A store partitioned by book and alias, in column order."""
    return spark.read.schema(STORE_SCHEMA).parquet(path).select(*[part.split()[0] for part in STORE_SCHEMA.split(", ")])


def stream_folder(store: str, book: str, alias: str) -> str:
    """Where a partitioned store keeps one stream; some marks in folder names are written as their code."""
    book, alias = (re.sub(r"[\x00-\x1f\"#%'*/:=?\\\x7f{\[\]^]", lambda m: f"%{ord(m[0]):02X}", name) for name in (book, alias))
    return f"{store.rstrip('/')}/book={book}/session_alias={alias}"


def reprocess_alias(
    spark: SparkSession, lines: DataFrame, rules_df: DataFrame, store: str, alias: str, *, book: str = DEFAULT_BOOK, now=DEFAULT_NOW,
) -> DataFrame:
    """Read all lines of one alias again and put the result in place of its stream in ``store``; gives its rejects.

    Other streams' files are not touched.  The new stream is written apart first,
    so a run that fails while reading leaves the old one.  An alias without a
    valid rule raises ``ValueError`` before anything is read.
    """
    if alias not in {rule.alias for rule in load_rules(rules_df)}:
        raise ValueError(f"no valid rule for alias {alias!r}")
    found = read_logs(lines, rules_df.where(F.col("alias") == alias), book=book, now=now)
    fresh = work_dir(spark, "reprocessed")
    write_table(found.messages.drop("file_name", "line_pos", "body_index"), fresh)
    messages = spark.read.schema(STORE_SCHEMA).parquet(fresh)
    if messages.isEmpty():  # no row names the partition, so it is written directly
        write_table(messages.drop(*STREAM), stream_folder(store, book, alias))
    else:
        messages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*STREAM).parquet(store)
    return found.rejects


def reprocess_alias_job(spark: SparkSession, folder: str, alias: str = "app_events", book: str = DEFAULT_BOOK) -> DataFrame:
    """The whole store after one alias was read again; its rejects and its read progress are written too."""
    out = work_dir(spark, "reprocess_alias")
    write_table(tables.stored_messages(spark, folder), f"{out}/messages", STREAM)
    rejects = reprocess_alias(spark, tables.log_lines(spark, folder), tables.alias_rules(spark, folder), f"{out}/messages", alias, book=book)
    write_table(rejects, f"{out}/rejects")
    write_appended_offsets(spark, folder, f"{out}/read_offsets", alias)
    return read_store(spark, f"{out}/messages")


def lost_messages(messages: DataFrame, batches: DataFrame) -> DataFrame:
    """Messages whose number no batch of their stream holds.

    Batches are compared by their first and last number; only those with numbers
    missing in between are taken apart.
    """
    dense = F.col("size") == F.col("last_sequence") - F.col("first_sequence") + 1
    stream = ["book", F.col("session_group").alias("session_alias")]
    ranges = batches.where(dense).select(*stream, "first_sequence", "last_sequence").union(
        batches.where(~dense).select(*stream, F.explode("messages.sequence").alias("first_sequence"))
        .withColumn("last_sequence", F.col("first_sequence")))
    part = F.explode(F.expr(f"sequence(first_sequence div {RANGE_PART}, last_sequence div {RANGE_PART})"))
    held = ranges.withColumn("part", part).alias("held")
    ours = messages.withColumn("part", F.expr(f"sequence div {RANGE_PART}")).alias("ours")
    same = [F.col(f"ours.{c}") == F.col(f"held.{c}") for c in (*STREAM, "part")]
    return ours.join(held, [*same, F.col("sequence").between(F.col("first_sequence"), F.col("last_sequence"))], "left_anti").drop("part")


def republish_lost(messages: DataFrame, batches: DataFrame, store: str, max_size: int = 100) -> DataFrame:
    """Add the messages that the store of ``batches`` lacks to it, in batches; gives these messages.

    ``store`` is the folder that ``batches`` was read from, partitioned by book and
    session group; the batches in it stay as they are.
    """
    path = work_dir(messages.sparkSession, "lost")
    write_table(lost_messages(messages, batches), path)
    lost = messages.sparkSession.read.schema(messages.schema).parquet(path)
    batch_messages(lost, max_size, first=1).write.mode("append").partitionBy("book", "session_group").parquet(store)
    return lost


def maintained(stored: DataFrame, keep_from) -> DataFrame:
    """Stored messages from ``keep_from`` on and the last of each stream, however old; repeated rows once."""
    newest = broadcast_if_small(stored.groupBy(*STREAM).agg(F.max("sequence").alias("newest")))
    kept = stored.join(newest, STREAM).where((F.col("ts_ns") >= instant_nanos(keep_from)) | (F.col("sequence") == F.col("newest")))
    return kept.drop("newest").dropDuplicates([*STREAM, "sequence"])


def current_version(spark: SparkSession, store: str) -> int:
    """The last version of the store that was finished; 0 before the first."""
    try:
        return spark.read.parquet(f"{store}/versions").agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def quarantine(rejects: DataFrame, folder: str) -> None:
    """Write rejected lines as the next version of those in ``folder``; it counts once its row stands in ``versions``."""
    spark = rejects.sparkSession
    version = current_version(spark, folder) + 1
    write_table(rejects.select(*REJECT_COLUMNS), f"{folder}/lines/version={version}")
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{folder}/versions")


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected lines that still wait in ``folder``."""
    return spark.read.parquet(f"{folder}/lines/version={current_version(spark, folder)}")


def retry_rejects(
    spark: SparkSession, store: str, rejected: str, rules_df: DataFrame, *, book: str = DEFAULT_BOOK, now=DEFAULT_NOW,
) -> DataFrame:
    """Parse quarantined lines by corrected rules and add their messages to ``store``; gives these messages.

    ``store`` is partitioned by book and alias and keeps file and line of each
    message; its rows stay as they are, and numbers go on after them.  The log
    files are not needed.  Lines that fail again stay in ``rejected`` with their
    new error, as do those of aliases without a valid rule.

    Lines leave ``rejected`` after their messages are stored.  If a run stops in
    between, the next one finds their messages in the store and adds none twice.
    """
    rules, line = load_rules(rules_df), ["session_alias", "file_name", "line_pos"]
    rejects, stored = quarantined(spark, rejected), spark.read.schema(MESSAGE_SCHEMA).parquet(store).where(F.col("book") == book)
    has_rule = F.col("session_alias").isin([rule.alias for rule in rules])
    waiting = rejects.where(has_rule).select(*line, "line")
    settled = stored.select(*line).join(broadcast_if_small(waiting.select(*line).distinct()), line, "left_semi").distinct()
    good, failed = split_rejects(unique_parsed(parse_lines(waiting.join(settled, line, "left_anti"), rules)))
    start = stored.groupBy("session_alias").agg(F.max("sequence").alias("start"))
    path = work_dir(spark, "retried")
    write_table(number_messages(good, book, instant_nanos(now), start, deduplicated=True), path)
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    messages.write.mode("append").partitionBy(*STREAM).parquet(store)
    quarantine(failed.select(*REJECT_COLUMNS).unionByName(rejects.where(~has_rule).select(*REJECT_COLUMNS)), rejected)
    return messages.select(*MESSAGE_COLUMNS)


def maintain_store(spark: SparkSession, stored: DataFrame, store: str, keep_from) -> DataFrame:
    """Write a new version of a message store without expired and repeated messages; gives its messages.

    A version's messages lie in one folder with few files per stream.  It counts
    from the moment its row stands in ``versions``, so readers that ask
    :func:`current_version` see the old store or the new one.
    """
    version = current_version(spark, store) + 1
    path = f"{store}/messages/version={version}"
    # one task per stream and range of numbers, so that a stream gets few files and a large one several
    rows = maintained(stored, keep_from).withColumn("part", F.expr("sequence div 5000000"))
    write_table(rows.repartition(*STREAM, "part").drop("part"), path, STREAM)
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{store}/versions")
    return read_store(spark, path)


def maintain_store_job(spark: SparkSession, folder: str, keep_from: str = "2024-03-15T00:00:00Z") -> DataFrame:
    """The message store after its upkeep."""
    return maintain_store(spark, tables.stored_messages(spark, folder), work_dir(spark, "maintain_store"), keep_from)


# what the store holds after its upkeep with messages kept from 2024-03-15
MAINTAINED_SQL = r"""
select distinct on (book, session_alias, sequence) book, session_alias, direction, sequence, ts, ts_ns, body, log_timestamp
from (select *, max(sequence) over (partition by book, session_alias) as newest from stored_messages)
where ts_ns >= 1710460800000000000 or sequence = newest
"""
