"""Following a folder of growing text logs, run after run.

Each run lists the folder, reads what was added to files since the last one
and adds its messages to those of earlier runs.  The last line of a file that
was written to lately may be unfinished, so it waits for a later run.

Logs in rotation are renamed while new ones start under the old name, often with
the same first line.  So a file is known by what was read of it, never by its
name.  Progress holds the byte that reading stopped at and a hash of the bytes
around it; a file that still has them is read from there.  Any other file is read
whole and compared by a checksum of all lines taken.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.files import hold_open_tail
from tidelog.operators.routing import route_files
from tidelog.operators.rules import Rule, load_rules
from tidelog.operators.sequence import materialize
from tidelog.operators.sizing import broadcast_if_small
from tidelog.plans.files import finished_runs, last_numbers, messages_after, write_run
from tidelog.plans.read_logs import DEFAULT_BOOK, write_table
from tidelog.sources.appended import marks, read_from
from tidelog.sources.text import list_logs

PROGRESS = ("session_alias string, file_name string, fingerprint string, file_size long, modified_at timestamp, lines_read long, "
            "last_line long, taken long, bytes_read long, mark string")
KNOWN_BY = ["session_alias", "lines_read", "last_line", "taken"]


def changed_files(files: DataFrame, offsets: DataFrame) -> DataFrame:
    """Files that are not empty and differ in size or time from what was read of them."""
    return files.where("length > 0").join(
        offsets.select("file_name", F.col("file_size").alias("length"), F.col("modified_at").alias("modification_time")),
        ["file_name", "length", "modification_time"], "left_anti")


def continued_files(changed: DataFrame, progress: DataFrame) -> DataFrame:
    """Rows of ``progress`` under the ``path`` and ``file_name`` that now hold what was read then; ``old_name`` is the former name.

    ``changed`` has a row for each alias and file.  A file continues one that had
    its name, or its size and time, if the bytes around the start and around the
    end of what was read are the same.  Each continues one file at most, and must
    do so for all its aliases.
    """
    old = progress.where("mark is not null").withColumnRenamed("file_name", "old_name")
    files = changed.select("session_alias", "path", "file_name", "length", "modification_time")
    same_file = (F.col("length") == F.col("file_size")) & (F.col("modification_time") == F.col("modified_at"))
    named = files.join(old.withColumn("file_name", F.col("old_name")), ["session_alias", "file_name"]).where(~same_file)
    moved = files.withColumnsRenamed({"length": "file_size", "modification_time": "modified_at"}).join(
        old, ["session_alias", "file_size", "modified_at"])
    columns = ["session_alias", "path", "file_name", "old_name", "fingerprint", "lines_read", "last_line", "taken", "bytes_read", "mark"]
    maybe = materialize(named.where("length >= bytes_read").select(*columns, F.lit(1).alias("turn")).union(moved.select(*columns, F.lit(0))))
    fits = maybe.join(marks(maybe.select("path", F.col("bytes_read").alias("at"))).withColumnRenamed("at", "bytes_read"), ["path", "bytes_read", "mark"])
    pairs = fits.groupBy("file_name", "old_name").agg(F.count("*").alias("aliases"), F.max("bytes_read").alias("most"), F.min("turn").alias("turn"))
    pairs = pairs.join(files.groupBy("file_name").agg(F.count("*").alias("aliases")), ["file_name", "aliases"])
    for one, other in (("file_name", "old_name"), ("old_name", "file_name")):
        best = Window.partitionBy(one).orderBy(F.desc("most"), "turn", F.col("file_name") != F.col("old_name"), other)
        pairs = pairs.withColumn("place", F.row_number().over(best)).where("place = 1").drop("place")
    return materialize(fits.join(pairs.select("file_name", "old_name"), ["file_name", "old_name"]).select(*columns))


def line_hashes(lines: DataFrame) -> DataFrame:
    """``file_name, line_pos, hash, stop``; the hash covers place and text, so that a file's hashes add up (by xor) to a checksum."""
    return lines.select("file_name", "line_pos", F.xxhash64("line_pos", "line").alias("hash"), "stop")


def known_starts(hashes: DataFrame, progress: DataFrame) -> DataFrame:
    """``session_alias, file_name, start, refused``: how far each file was read, under whatever name.

    A file continues a row of ``progress`` if it begins with exactly the lines
    taken then.  Files that begin alike share out the rows that fit them: each
    row serves one file, first one of the same name, and a file takes the row
    that read most of it.  Files that fit none are absent.
    """
    known = progress.groupBy(*KNOWN_BY).agg(F.count("*").alias("rows"))
    # only files whose line at that place equals the last one taken are candidates
    last = known.select("session_alias", "taken", "rows", F.col("lines_read").alias("line_pos"), F.col("last_line").alias("hash"))
    found = hashes.drop("stop").join(broadcast_if_small(last), ["line_pos", "hash"]).withColumnsRenamed({"line_pos": "lines_read", "hash": "last_line"})
    spans = broadcast_if_small(found.select("file_name", "lines_read").distinct())
    sums = hashes.join(spans, "file_name").where("line_pos <= lines_read").groupBy("file_name", "lines_read").agg(
        F.bit_xor("hash").alias("taken"))
    named = progress.select(*KNOWN_BY, "file_name", F.lit(True).alias("named")).distinct()
    fits = found.join(sums, ["file_name", "lines_read", "taken"]).join(named, [*KNOWN_BY, "file_name"], "left")
    most = F.max("lines_read").over(Window.partitionBy("session_alias", "file_name"))
    turn = F.row_number().over(Window.partitionBy(*KNOWN_BY).orderBy(F.col("lines_read") < F.col("most"), F.col("named").isNull(), "file_name"))
    served = fits.withColumn("most", most).withColumn("turn", turn).where("turn <= rows")
    return served.groupBy("session_alias", "file_name").agg(F.max("lines_read").alias("start")).withColumn("refused", F.lit(False))


def read_progress(hashes: DataFrame, continued: DataFrame, files: DataFrame, rules: list[Rule]) -> DataFrame:
    """A row of progress for each alias and file: all of the file's lines are taken, those of earlier runs included."""
    parts = hashes.select("file_name", "line_pos", "hash", F.col("hash").alias("taken"), F.hex("hash").alias("fingerprint"), "stop")
    parts = parts.union(continued.select("file_name", "lines_read", "last_line", "taken", "fingerprint", "bytes_read").distinct())
    read = parts.groupBy("file_name").agg(
        F.max("line_pos").alias("lines_read"), F.max_by("hash", "line_pos").alias("last_line"), F.bit_xor("taken").alias("taken"),
        F.min_by("fingerprint", "line_pos").alias("fingerprint"), F.max_by("stop", "line_pos").alias("bytes_read"))
    listed = files.select("path", "file_name", F.col("length").alias("file_size"), F.col("modification_time").alias("modified_at"))
    read = materialize(read.join(listed, "file_name"))
    marked = marks(read.where("bytes_read is not null").select("path", F.col("bytes_read").alias("at"))).withColumnRenamed("at", "bytes_read")
    return route_files(read.join(marked, ["path", "bytes_read"], "left"), rules)


def follow_log_folder(
    spark: SparkSession, logs: str, rules_df: DataFrame, out_dir: str, *, book: str = DEFAULT_BOOK, now=None,
    still_seconds: float = 5.0,
) -> dict[str, str]:
    """Take what was added to the folder ``logs`` since the last run; gives the paths of this run's tables.

    Tables are written as by ``run_read_logs_incremental``, and the listing as
    ``files``.  A renamed file is not read again, and a new one under an old name
    is read from its first line, as is one that no longer begins as it did.
    ``now`` times lines without a time of their own (default: the run's start).
    A file still for ``still_seconds`` counts as finished.
    """
    out_dir, started = out_dir.rstrip("/"), time.time_ns()
    rules, last = load_rules(rules_df), finished_runs(spark, out_dir)
    offsets = spark.read.schema(PROGRESS).parquet(f"{out_dir}/read_offsets/run={last}") if last else spark.createDataFrame([], PROGRESS)
    # written once, as the folder goes on changing; a file whose last line waits counts a byte short, so the next run reads it again
    waits = F.unix_micros("modification_time") * 1000 + int(still_seconds * 1e9) > started
    write_table(list_logs(spark, logs).withColumn("length", F.col("length") - waits.cast("int")), f"{out_dir}/files/run={last + 1}")
    files = spark.read.parquet(f"{out_dir}/files/run={last + 1}")
    changed = route_files(changed_files(files, offsets), rules)
    # files that didn't change keep their progress; that of all others can belong to any file
    listed = files.join(changed.select("file_name"), "file_name", "left_anti").select("file_name")
    kept, free = offsets.join(listed, "file_name", "left_semi"), offsets.join(listed, "file_name", "left_anti")
    continued = continued_files(changed, free)
    starts = continued.select("file_name", F.col("bytes_read").alias("first"), F.col("lines_read").alias("lines_before")).distinct()
    to_read = changed.select("path", "file_name", (F.col("length") + waits.cast("int")).alias("size")).distinct()
    lines = read_from(to_read.join(starts, "file_name", "left").fillna(0, ["first", "lines_before"]))
    lines = hold_open_tail(lines, files, rules, started, int(still_seconds * 1e9)).withColumn("line", F.make_valid_utf8("line"))
    hashes = materialize(line_hashes(lines))  # read several times, unlike the texts
    free = free.join(continued.select(F.col("old_name").alias("file_name")), "file_name", "left_anti")
    known = known_starts(hashes.join(continued.select("file_name"), "file_name", "left_anti"), free)
    messages, rejects = messages_after(
        lines.drop("stop"), known, rules, book=book, now=started if now is None else now, start=last_numbers(spark, out_dir, last))
    progress = read_progress(hashes, continued, files, rules).select(*offsets.columns).unionByName(kept)
    nothing_refused = progress.where(F.lit(False)).select("session_alias", "file_name")
    return write_run(spark, out_dir, last + 1, rules_df, (messages, rejects, progress, nothing_refused))


def keep_following(
    spark: SparkSession, logs: str, rules_df: DataFrame, out_dir: str, every: str = "5 seconds", **options
) -> StreamingQuery:
    """Repeat :func:`follow_log_folder` at an interval until the returned query is stopped."""
    def run(_ticks: DataFrame, _epoch: int) -> None:
        follow_log_folder(spark, logs, rules_df, out_dir, **options)

    return (spark.readStream.format("rate").load().writeStream.foreachBatch(run)
            .option("checkpointLocation", f"{out_dir.rstrip('/')}/clock").trigger(processingTime=every).start())
