"""File-level operators over a listing and stored read progress.

A listing has one row per file (``path, file_name, length,
modification_time``); progress (``read_offsets``) one row per alias and file.
Both are far smaller than the lines, but still grow with the data, so nothing
here gathers them on one task: ranks use a range-partitioned sort plus a
per-partition prefix count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.functions.timestamps import readable, spark_pattern
from tidelog.operators.routing import name_matches
from tidelog.operators.rules import Rule
from tidelog.operators.sequence import materialize
from tidelog.operators.sizing import broadcast_if_small


def global_rank(df: DataFrame, order: Sequence[Column], out_col: str = "rank") -> DataFrame:
    """Rank rows 1..n by ``order`` without pulling them onto one task.

    A range-partitioned sort orders the rows across partitions; a row's rank
    is the count of rows in earlier partitions plus its place in its own.  The
    sorted rows are checkpointed so both uses see the same partitions.  The
    per-partition table has one row per partition, a bound known up front,
    and is broadcast.
    """
    ordered = materialize(
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
    )
    counts = ordered.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    counts = counts.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return (
        ordered.join(F.broadcast(counts.select("_pid", "_first", "_before")), "_pid")
        .withColumn(out_col, (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_id", "_first", "_before")
    )


def order_files(files: DataFrame) -> DataFrame:
    """Rank files as a reader visits them: base name ignoring case, then exact, then path."""
    return global_rank(files, [F.lower(F.col("file_name")), F.col("file_name"), F.col("path")])


def order_files_by_key(
    files: DataFrame,
    regex: str = r"-(\d+)\.log$",
    compare_as: str = "NUMBER",
    reversed_order: bool = False,
    time_format: str | None = None,
) -> DataFrame:
    """Rank files by a key cut from their names, read as number, time or text.

    Names without a readable key sort first (last when reversed); with a time
    format that cannot be read, all names do.
    """
    kind = compare_as.upper()
    raw = F.when(F.col("file_name").rlike(regex), F.regexp_extract("file_name", regex, 1))
    if kind == "NUMBER":
        typed = F.expr("try_cast(_raw as double)")
    elif kind == "TIME":
        if not time_format:
            raise ValueError("compare_as TIME needs a time_format")
        pattern = spark_pattern(time_format)
        typed = F.try_to_timestamp(F.col("_raw"), F.lit(pattern)) if readable(pattern) else F.lit(None).cast("timestamp")
    elif kind == "STRING":
        typed = F.col("_raw")
    else:
        raise ValueError(f"unknown compare_as {compare_as!r}")
    keyed = files.withColumn("_raw", raw).withColumn("_key", typed)
    keyed = keyed.withColumn("sort_key", F.when(F.col("_key").isNotNull(), F.col("_raw")))
    keys = ["_key"]
    if kind == "NUMBER":  # doubles that are equal may stand for different whole numbers
        keyed = keyed.withColumn("_exact", F.expr("try_cast(_raw as decimal(38, 9))"))
        keys.append("_exact")
    keys = [F.col(k).desc_nulls_last() if reversed_order else F.col(k).asc_nulls_first() for k in keys]
    ranked = global_rank(keyed, [*keys, F.col("file_name"), F.col("path")])
    return ranked.drop("_raw", "_key", "_exact")


def first_lines(lines: DataFrame) -> DataFrame:
    """Each file's first line (smallest ``line_pos``), found over numbers alone; texts are read for those rows only."""
    starts = lines.groupBy("file_name").agg(F.min("line_pos").alias("line_pos"))
    firsts = lines.join(broadcast_if_small(starts), ["file_name", "line_pos"])
    return firsts.select("file_name", F.col("line").alias("first_line")).dropDuplicates(["file_name"])


def file_fingerprints(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_name, fingerprint, shared`` for every listed file.

    The fingerprint is the SHA-256 of the first line's UTF-8 (a null line
    counts as empty); files without lines have none.  ``shared`` tells that
    another listed file carries the same fingerprint.
    """
    firsts = first_lines(lines).select(
        "file_name", F.sha2(F.coalesce(F.col("first_line"), F.lit("")), 256).alias("fingerprint")
    )
    prints = files.select("file_name").join(firsts, "file_name", "left")
    counts = prints.where(F.col("fingerprint").isNotNull()).groupBy("fingerprint").agg(F.count("*").alias("_n"))
    return prints.join(counts, "fingerprint", "left").select(
        "file_name", "fingerprint", F.coalesce(F.col("_n") > 1, F.lit(False)).alias("shared")
    )


def follow_renames(offsets: DataFrame, files: DataFrame, prints: DataFrame) -> DataFrame:
    """Carry progress of files no longer listed to their renamed successor.

    ``new_name`` is the one listed file with the stored fingerprint, unless
    several files share it or the alias already has progress under that name.
    """
    listed = files.select("file_name")
    gone = offsets.join(listed, "file_name", "left_anti")
    unique = (
        prints.where(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.count("*").alias("_n"), F.first("file_name").alias("_candidate"))
        .where(F.col("_n") == 1)
        .select("fingerprint", "_candidate")
    )
    taken = offsets.select("session_alias", F.col("file_name").alias("_candidate"), F.lit(True).alias("_taken"))
    matched = gone.join(unique, "fingerprint", "left").join(taken, ["session_alias", "_candidate"], "left")
    return matched.select(
        "session_alias",
        F.col("file_name").alias("old_name"),
        F.when(F.col("_taken").isNull(), F.col("_candidate")).alias("new_name"),
        "lines_read",
    )


def detect_truncation(files: DataFrame, offsets: DataFrame, allow_truncate: bool = True) -> DataFrame:
    """Files listed now that are shorter than when they were read."""
    joined = offsets.join(files.select("file_name", "length"), "file_name").where(
        F.col("file_size") > F.col("length")
    )
    action = F.lit("reread" if allow_truncate else "report")
    return joined.select(
        "session_alias",
        "file_name",
        F.col("file_size").alias("stored_size"),
        F.col("length").alias("current_size"),
        action.alias("action"),
        (F.lit(0).cast("bigint") if allow_truncate else F.col("lines_read")).alias("new_lines_read"),
    )


def read_appended(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Lines past the stored progress of their (alias, file); all lines of new files.

    ``lines`` carries ``session_alias``.  ``new_lines_read`` is the file's
    largest ``line_pos``.
    """
    progress = offsets.select("session_alias", "file_name", "lines_read").dropDuplicates(
        ["session_alias", "file_name"]
    )
    last = lines.groupBy("session_alias", "file_name").agg(F.max("line_pos").alias("new_lines_read"))
    kept = lines.join(broadcast_if_small(progress), ["session_alias", "file_name"], "left").where(
        F.col("lines_read").isNull() | (F.col("line_pos") > F.col("lines_read"))
    )
    return kept.join(broadcast_if_small(last), ["session_alias", "file_name"]).drop("lines_read")


def new_offsets(lines: DataFrame, files: DataFrame, prints: DataFrame) -> DataFrame:
    """Progress after reading: per alias and file the last line, size, time, fingerprint."""
    last = lines.groupBy("session_alias", "file_name").agg(F.max("line_pos").alias("lines_read"))
    return (
        last.join(files.select("file_name", F.col("length").alias("file_size"), F.col("modification_time").alias("modified_at")), "file_name")
        .join(prints.select("file_name", "fingerprint"), "file_name", "left")
        .select(
            "session_alias", "file_name", F.coalesce("fingerprint", F.lit("")).alias("fingerprint"),
            "file_size", "modified_at", "lines_read",
        )
    )


def accept_newer(files: DataFrame, offsets: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per alias, its files not older than the newest file it already consumed."""
    bounds = offsets.groupBy("session_alias").agg(F.max("modified_at").alias("_bound"))
    per_rule = files.where(F.lit(False)).select(F.lit("").alias("session_alias"), "file_name", "modification_time")
    for r in rules:
        part = files.where(name_matches("file_name", r.path_filter)).select(
            F.lit(r.alias).alias("session_alias"), "file_name", "modification_time"
        )
        per_rule = per_rule.unionByName(part)
    joined = per_rule.join(broadcast_if_small(bounds), "session_alias", "left")
    return joined.where(F.col("_bound").isNull() | (F.col("modification_time") >= F.col("_bound"))).drop("_bound")


def unrouted_files(files: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Listed files that no rule's path filter takes."""
    taken = None
    for r in rules:
        m = name_matches("file_name", r.path_filter)
        taken = m if taken is None else (taken | m)
    if taken is None:
        return files
    return files.where(~taken)


def hold_open_tail(
    lines: DataFrame,
    files: DataFrame,
    rules: Sequence[Rule],
    as_of_ns: int,
    stale_ns: int = 1_000_000_000,
    leave_last_open: bool = False,
) -> DataFrame:
    """Lines minus each file's possibly partial last line.

    A file's last line waits until the file has been still for ``stale``;
    with ``leave_last_open`` the newest file of each alias keeps its last
    line back regardless.
    """
    last = lines.groupBy("file_name").agg(F.max("line_pos").alias("line_pos"))
    mod_ns = F.unix_micros("modification_time") * 1000
    recent = files.where(mod_ns + F.lit(stale_ns) > F.lit(as_of_ns)).select("file_name")
    held = recent
    if leave_last_open:
        for r in rules:
            mine = files.where(name_matches("file_name", r.path_filter))
            newest = mine.agg(F.max("modification_time").alias("modification_time"))
            held = held.unionByName(mine.join(newest, "modification_time").select("file_name"))
    withheld = last.join(held.distinct(), "file_name")
    # at most one row per file: counted, then broadcast, so lines are not shuffled
    return lines.join(broadcast_if_small(withheld), ["file_name", "line_pos"], "left_anti")
