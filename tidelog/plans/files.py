"""File-level jobs and the incremental read over growing, renamed and shrunk files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timestamps import instant_nanos
from tidelog.operators import files as file_ops
from tidelog.operators import errors as err_ops
from tidelog.operators.messages import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from tidelog.operators.parse import parse_lines, split_rejects
from tidelog.operators.routing import route_files
from tidelog.operators.rules import Rule, check_rules, load_rules, rule_by_alias
from tidelog.operators.sizing import broadcast_if_small
from tidelog.plans.lines import compiling_rules, distinct_lines
from tidelog.plans.read_logs import (
    DEFAULT_BOOK, DEFAULT_NOW, REJECT_COLUMNS, number_messages, read_written, unique_parsed, write_table,
)
from tidelog.session import work_dir
from tidelog.sources import tables

OFFSET_COLUMNS = ["session_alias", "file_name", "fingerprint", "file_size", "modified_at", "lines_read"]


def order_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files ranked as the reader visits them."""
    return file_ops.order_files(tables.log_files(spark, folder)).select("path", "file_name", "rank")


def order_files_by_key_job(
    spark: SparkSession, folder: str, regex: str = r"-(\d+)\.log$", compare_as: str = "NUMBER",
    reversed_order: bool = False, time_format: str | None = None,
) -> DataFrame:
    """Listed files ranked by a key cut from their names."""
    ranked = file_ops.order_files_by_key(tables.log_files(spark, folder), regex, compare_as, reversed_order, time_format)
    return ranked.select("path", "file_name", "sort_key", "rank")


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return file_ops.file_fingerprints(tables.log_files(spark, folder), tables.log_lines(spark, folder))


def file_fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed file's first-line fingerprint and whether another file shares it."""
    return fingerprints(spark, folder)


def follow_renames_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored progress of vanished files carried to their renamed successors."""
    return file_ops.follow_renames(
        tables.read_offsets(spark, folder), tables.log_files(spark, folder), fingerprints(spark, folder)
    )


def detect_truncation_job(spark: SparkSession, folder: str, allow_truncate: bool = True) -> DataFrame:
    """Files that shrank since they were read: reread, or written as corrupted sources when not allowed."""
    truncated = file_ops.detect_truncation(
        tables.log_files(spark, folder), tables.read_offsets(spark, folder), allow_truncate
    )
    write_table(truncation_events(truncated), work_dir(spark, "detect_truncation") + "/corrupted_sources")
    return truncated


def truncation_events(truncated: DataFrame) -> DataFrame:
    """Forbidden truncations as corrupted-source rows."""
    return truncated.where(F.col("action") == "report").select(
        "file_name", "session_alias", F.lit(0).cast("bigint").alias("first_bad_line_pos"),
        F.lit("truncated").alias("first_error_kind"), F.lit(0).cast("bigint").alias("bad_lines"),
    )


def read_appended_job(spark: SparkSession, folder: str, alias: str = "gw_fix", out_dir: str | None = None) -> DataFrame:
    """Lines of one alias's files past its stored progress, written to ``out_dir``; the new progress is written last."""
    out_dir = out_dir or work_dir(spark, "read_appended")
    rule = rule_by_alias(tables.alias_rules(spark, folder), alias)
    routed = route_files(distinct_lines(spark, folder), [rule])
    kept = file_ops.read_appended(routed, tables.read_offsets(spark, folder))
    kept = kept.select("file_name", "line_pos", "line", "new_lines_read")
    write_table(kept, f"{out_dir}/lines")
    write_appended_offsets(spark, folder, f"{out_dir}/read_offsets", alias)
    return read_written(spark, f"{out_dir}/lines", kept)


def write_appended_offsets(spark: SparkSession, folder: str, out_path: str, alias: str = "gw_fix") -> DataFrame:
    """Write the alias's new progress rows after an appended read; return them."""
    rule = rule_by_alias(tables.alias_rules(spark, folder), alias)
    routed = route_files(tables.log_lines(spark, folder), [rule])
    offsets = file_ops.new_offsets(routed, tables.log_files(spark, folder), fingerprints(spark, folder))
    write_table(offsets, out_path)
    return spark.read.parquet(out_path)


def hold_open_tail_job(
    spark: SparkSession, folder: str, as_of: str = "2024-03-16T00:00:00Z", stale_seconds: float = 1.0,
    leave_last_open: bool = False,
) -> DataFrame:
    """Distinct lines, each file's last line withheld until the file is still."""
    rules = compiling_rules(spark, folder)
    return file_ops.hold_open_tail(
        distinct_lines(spark, folder), tables.log_files(spark, folder), rules, instant_nanos(as_of),
        int(stale_seconds * 1e9), leave_last_open,
    ).select("file_name", "line_pos", "line")


def accept_newer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per alias, files not older than the newest one it consumed."""
    rules = compiling_rules(spark, folder)
    return file_ops.accept_newer(tables.log_files(spark, folder), tables.read_offsets(spark, folder), rules)


def unrouted_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files that no valid rule reads."""
    rules = load_rules(tables.alias_rules(spark, folder))
    return file_ops.unrouted_files(tables.log_files(spark, folder), rules).select(
        "path", "file_name", "length", "modification_time"
    )


def incremental_starts(
    files: DataFrame, offsets: DataFrame, prints: DataFrame, aliases: list[str], allow_truncate: bool = True,
) -> DataFrame:
    """Per (alias, listed file): where reading starts, and whether it is refused.

    The start is the stored ``lines_read`` under the file's name; failing
    that, of the alias's one stored row with the file's current fingerprint;
    failing that 0.  A file now shorter than its stored size starts at 0, or is
    refused (``refused``) when truncation is not allowed.
    """
    offsets = offsets.where(F.col("session_alias").isin(aliases))
    by_name = offsets.select(
        "session_alias", "file_name", F.col("lines_read").alias("_n_read"), F.col("file_size").alias("_n_size")
    )
    single = (
        offsets.groupBy("session_alias", "fingerprint")
        .agg(F.count("*").alias("_c"), F.first("lines_read").alias("_f_read"), F.first("file_size").alias("_f_size"))
        .where(F.col("_c") == 1)
        .drop("_c")
    )
    current = files.select("file_name", "length").join(prints, "file_name", "left")
    by_fp = current.join(single, "fingerprint").select(
        "session_alias", "file_name", "_f_read", "_f_size"
    )
    starts = by_name.join(by_fp, ["session_alias", "file_name"], "full").join(
        current.select("file_name", "length"), "file_name"
    )
    stored_size = F.coalesce(F.col("_n_size"), F.col("_f_size"))
    shrunk = F.coalesce(F.col("length") < stored_size, F.lit(False))
    base = F.coalesce(F.col("_n_read"), F.col("_f_read"), F.lit(0)).cast("bigint")
    return starts.select(
        "session_alias",
        "file_name",
        F.when(shrunk, F.lit(0).cast("bigint")).otherwise(base).alias("start"),
        (shrunk & F.lit(not allow_truncate)).alias("refused"),
        shrunk.alias("shrunk"),
    )


def messages_after(
    lines: DataFrame, starts: DataFrame, rules: list[Rule], *, book: str, now, start: DataFrame | None, drop_empty: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(messages, rejects) of the lines past ``starts``: ``session_alias, file_name, start, refused``.

    Lines of files without a start count from the first.  ``start``
    (``session_alias, start``) holds each stream's last number so far.
    """
    # one row per (alias, file): counted, then broadcast, so the lines are not
    # shuffled by file (one file may hold a large share of them)
    routed = route_files(lines, rules).join(broadcast_if_small(starts), ["session_alias", "file_name"], "left")
    fresh = routed.where(
        ~F.coalesce(F.col("refused"), F.lit(False)) & (F.col("line_pos") > F.coalesce(F.col("start"), F.lit(0)))
    ).drop(*starts.columns[2:])
    good, rejects = split_rejects(unique_parsed(parse_lines(fresh, rules)))
    now_ns = instant_nanos(now) if isinstance(now, str) else now
    return number_messages(good, book, now_ns, start, deduplicated=True, drop_empty=drop_empty), rejects


def read_new_lines(
    lines: DataFrame, files: DataFrame, offsets: DataFrame, rules: list[Rule], *, book: str = DEFAULT_BOOK,
    now=DEFAULT_NOW, allow_truncate: bool = True, start: DataFrame | None = None, drop_empty: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(messages of new lines, rejects, new offsets, refused truncations).

    ``files`` lists all files as they stand now; ``lines`` needs to hold only
    those that may have new lines, as others keep their stored ``offsets``.
    ``start`` (``session_alias, start``) holds each stream's last number so far.
    With ``drop_empty``, empty bodies give no message.
    """
    # one row per listed file, read by both the starts and the new progress
    prints = file_ops.file_fingerprints(files, lines).cache()
    starts = incremental_starts(files, offsets, prints, [r.alias for r in rules], allow_truncate).cache()
    messages, rejects = messages_after(lines, starts, rules, book=book, now=now, start=start, drop_empty=drop_empty)
    refused = starts.where("refused").select("session_alias", "file_name")
    seen = route_files(lines, rules).join(refused, ["session_alias", "file_name"], "left_anti")
    progress = file_ops.new_offsets(seen, files, prints).join(
        starts.select("session_alias", "file_name", "start"), ["session_alias", "file_name"], "left"
    ).withColumn("lines_read", F.greatest("lines_read", "start")).select(*OFFSET_COLUMNS)
    kept_old = offsets.join(progress.select("session_alias", "file_name"), ["session_alias", "file_name"], "left_anti")
    # a renamed file's progress now stands under its new name; the old row would make the next rename ambiguous
    renamed = kept_old.join(files.select("file_name"), "file_name", "left_anti").join(
        progress.select("session_alias", "fingerprint"), ["session_alias", "fingerprint"], "left_semi")
    kept_old = kept_old.join(renamed.select("session_alias", "file_name"), ["session_alias", "file_name"], "left_anti")
    new_offsets = progress.unionByName(kept_old.select(*OFFSET_COLUMNS))
    return messages, rejects, new_offsets, refused


def read_logs_incremental(
    spark: SparkSession, folder: str, *, offsets: DataFrame | None = None, lines: DataFrame | None = None, **options
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """:func:`read_new_lines` over a folder of tables.

    ``offsets`` is the stored progress and ``lines`` the lines as they stand
    now; by default the folder's ``read_offsets`` and ``log_lines`` tables.
    """
    return read_new_lines(
        tables.log_lines(spark, folder) if lines is None else lines, tables.log_files(spark, folder),
        tables.read_offsets(spark, folder) if offsets is None else offsets, load_rules(tables.alias_rules(spark, folder)),
        **options)


def read_logs_incremental_job(spark: SparkSession, folder: str, allow_truncate: bool = True) -> DataFrame:
    """Messages of lines past stored progress, handling shrunk and renamed files."""
    messages, _, _, _ = read_logs_incremental(spark, folder, allow_truncate=allow_truncate)
    return messages


def finished_runs(spark: SparkSession, out_dir: str) -> int:
    """The number of the last run that wrote its progress; 0 before the first."""
    try:
        return spark.read.parquet(f"{out_dir}/read_offsets").agg(F.max("run")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def messages_of_runs(spark: SparkSession, out_dir: str, runs: int) -> DataFrame:
    """The messages of the first ``runs`` runs; what an unfinished run left is not among them."""
    written = spark.read.schema(f"{MESSAGE_SCHEMA}, run int").parquet(f"{out_dir}/messages")
    return written.where(F.col("run") <= runs).select(*MESSAGE_COLUMNS)


def last_numbers(spark: SparkSession, out_dir: str, runs: int) -> DataFrame | None:
    """``session_alias, start``: each stream's last number after ``runs`` runs."""
    if runs:
        return messages_of_runs(spark, out_dir, runs).groupBy("session_alias").agg(F.max("sequence").alias("start"))
    return None


def stored_progress(spark: SparkSession, out_dir: str, run: int) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/read_offsets/run={run}").select(*OFFSET_COLUMNS)


def write_run(
    spark: SparkSession, out_dir: str, run: int, rules_df: DataFrame,
    found: tuple[DataFrame, DataFrame, DataFrame, DataFrame], before_progress: Callable[[dict[str, str]], None] | None = None,
) -> dict[str, str]:
    """Write what :func:`read_new_lines` found as run number ``run``, its progress last; gives the tables' paths.

    ``before_progress`` can write more tables of the run; it gets the paths.
    """
    messages, rejects, offsets, refused = found
    names = ("messages", "rejects", "corrupted_sources", "run_events", "read_offsets")
    paths = {n: f"{out_dir}/{n}/run={run}" for n in names}
    write_table(messages, paths["messages"], ["book", "session_alias"])
    write_table(rejects.select(*REJECT_COLUMNS), paths["rejects"])
    rejects = spark.read.parquet(paths["rejects"])
    reported = err_ops.corrupted_sources(rejects).unionByName(
        truncation_events(refused.withColumn("action", F.lit("report")))
    )
    write_table(reported, paths["corrupted_sources"])
    aliases = [r.alias for r in load_rules(rules_df)]
    write_table(err_ops.run_events(aliases, rejects, check_rules(rules_df), spark.read.parquet(paths["corrupted_sources"])),
                paths["run_events"])
    if before_progress:
        before_progress(paths)
    write_table(offsets, paths["read_offsets"])
    return paths


def run_read_logs_incremental(
    spark: SparkSession, folder: str, out_dir: str, allow_truncate: bool = True, offsets: DataFrame | None = None
) -> dict[str, str]:
    """Run the incremental job once more into ``out_dir``; gives the paths of this run's tables.

    Every run writes folders of its own, ``<table>/run=<number>``, so reading
    ``<out_dir>/messages`` gives the messages of all runs.  A run goes on from
    the progress and the numbers of the last finished one.  Its progress is
    written last: until then the run counts as unfinished, and the next call
    repeats and overwrites it.
    """
    out_dir = out_dir.rstrip("/")
    last = finished_runs(spark, out_dir)
    if last and offsets is None:
        offsets = stored_progress(spark, out_dir, last)
    found = read_logs_incremental(
        spark, folder, allow_truncate=allow_truncate, offsets=offsets, start=last_numbers(spark, out_dir, last))
    return write_run(spark, out_dir, last + 1, tables.alias_rules(spark, folder), found)


def resume_incremental_twice_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two incremental runs into one folder: what each took of every file, and what is stored after both."""
    out = work_dir(spark, "resume_incremental_twice")
    for _ in range(2):
        run_read_logs_incremental(spark, folder, out)
    rules, files = load_rules(tables.alias_rules(spark, folder)), tables.log_files(spark, folder)
    prints, key = fingerprints(spark, folder), ["session_alias", "file_name"]

    def starts(offsets: DataFrame, name: str) -> DataFrame:
        return incremental_starts(files, offsets, prints, [r.alias for r in rules]).select(*key, F.col("start").alias(name))

    lines = route_files(tables.log_lines(spark, folder).select("file_name", "line_pos"), rules).distinct()
    lines = lines.join(files.select("file_name"), "file_name", "left_semi")
    for offsets, name in ((tables.read_offsets(spark, folder), "start"), (stored_progress(spark, out, 1), "second_start")):
        lines = lines.join(broadcast_if_small(starts(offsets, name)), key, "left").fillna(0, [name])
    taken = lines.groupBy(*key).agg(
        F.max("start").alias("start"), F.count_if(F.col("line_pos") > F.col("start")).alias("first_lines"),
        F.count_if(F.col("line_pos") > F.col("second_start")).alias("second_lines"))
    messages = messages_of_runs(spark, out, 2).groupBy(*key).agg(F.count("*").alias("messages"))
    return (taken.join(stored_progress(spark, out, 2).select(*key, "lines_read"), key, "left").join(messages, key, "left")
            .fillna(0, ["messages"])
            .select(*key, "start", "first_lines", "second_lines", "lines_read", "messages"))


def read_logs_incremental_written(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental run written to a fresh folder; its messages read back."""
    paths = run_read_logs_incremental(spark, folder, work_dir(spark, "read_logs_incremental"))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(paths["messages"]).select(*MESSAGE_COLUMNS)


ORDER_FILES_SQL = r"""
select path, file_name, row_number() over (order by lower(file_name), file_name, path) as rank from log_files
"""

FILE_FINGERPRINTS_SQL = r"""
with firsts as (select file_name, arg_min(coalesce(line, ''), line_pos) as first_line from log_lines group by 1),
p as (select f.file_name, sha256(x.first_line) as fingerprint from log_files f left join firsts x using (file_name))
select file_name, fingerprint,
       fingerprint is not null and count(*) over (partition by fingerprint) > 1 as shared
from p
"""

DETECT_TRUNCATION_SQL = r"""
select o.session_alias, o.file_name, o.file_size as stored_size, f.length as current_size,
       'reread' as action, 0::bigint as new_lines_read
from read_offsets o join log_files f using (file_name)
where o.file_size > f.length
"""

ACCEPT_NEWER_SQL = r"""
with b as (select session_alias, max(modified_at) as bound from read_offsets group by 1)
select r.alias as session_alias, f.file_name, f.modification_time
from log_files f join alias_rules r on regexp_full_match(f.file_name, r.path_filter)
left join b on b.session_alias = r.alias
where b.bound is null or f.modification_time >= b.bound
"""

READ_APPENDED_SQL = r"""
with l as (
  select distinct on (file_name, line_pos) file_name, line_pos, line from log_lines
  where regexp_full_match(file_name, (select path_filter from alias_rules where alias = 'gw_fix'))),
o as (select distinct file_name, lines_read from read_offsets where session_alias = 'gw_fix'),
m as (select file_name, max(line_pos) as new_lines_read from l group by 1)
select l.file_name, l.line_pos, l.line, m.new_lines_read
from l left join o using (file_name) join m using (file_name)
where o.lines_read is null or l.line_pos > o.lines_read
"""

HOLD_OPEN_TAIL_SQL = r"""
with l as (select distinct on (file_name, line_pos) file_name, line_pos, line from log_lines),
last as (select file_name, max(line_pos) as line_pos from l group by 1),
held as (
  select last.file_name, last.line_pos from last join log_files f using (file_name)
  where f.modification_time + interval 1 second > timestamptz '2024-03-16 00:00:00+00')
select l.* from l anti join held using (file_name, line_pos)
"""
