"""The whole batch job: log lines to numbered messages of every alias.

Plan, for any number of aliases and one scan of the lines:

1. route each line to every valid alias whose path filter takes its file
   (narrow ``explode``);
2. parse it by that alias's rule (narrow; one ``CASE`` per column);
3. split off lines with time errors as rejects;
4. hash-partition good lines by ``(alias, file, line_pos div C)`` - the only
   shuffle of the big data.  Repeated input lines are dropped inside it, and
   numbering (a ``row_number`` per chunk plus a prefix sum of chunk sizes)
   reuses it;
5. one message per body, time defaulted to ``now`` where the line had none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timestamps import instant_nanos, ts_from_nanos
from tidelog.operators import errors as err_ops
from tidelog.operators.messages import MESSAGE_COLUMNS, explode_bodies
from tidelog.operators.parse import parse_lines, split_rejects
from tidelog.operators.routing import route_files
from tidelog.operators.rules import Rule, check_rules, load_rules
from tidelog.operators.sequence import assign_sequence, cluster_by_chunk, materialize

DEFAULT_BOOK = "desk_book"
DEFAULT_NOW = "2024-03-16T00:00:00Z"
REJECT_COLUMNS = ["file_name", "line_pos", "session_alias", "line", "error_kind", "error"]



def stream_order():
    """Order of a stream's files: base name ignoring case, then exactly."""
    return [F.lower(F.col("file_name")), F.col("file_name")]


@dataclass
class ReadResult:
    """Messages and rejects of one run (lazy DataFrames)."""

    messages: DataFrame
    rejects: DataFrame
    rules: list[Rule]


def unique_parsed(parsed: DataFrame) -> DataFrame:
    """Parsed lines clustered by chunk with repeated lines dropped, checkpointed.

    The one shuffle of the job; good lines and rejects are both read from the
    checkpoint, so the regexes run once per line.
    """
    clustered = cluster_by_chunk(parsed, ["session_alias"], ["file_name"], "line_pos")
    unique = clustered.dropDuplicates(["session_alias", "file_name", "_chunk", "line_pos"])
    # only rejects keep their text; messages carry their bodies
    return materialize(unique.withColumn("line", F.when(F.col("error").isNotNull(), F.col("line"))))


def number_messages(
    good: DataFrame, book: str, now_ns: int | None, start: DataFrame | None = None, *, deduplicated: bool = False,
    drop_empty: bool = False,
) -> DataFrame:
    """Exploded and numbered messages of parsed good lines.

    With ``deduplicated`` the lines come from :func:`unique_parsed`;
    otherwise they are clustered and deduplicated here.  With ``drop_empty``,
    empty bodies (a pattern like ``.*`` gives one per line) are left out.
    """
    if deduplicated:
        unique = good
    else:
        clustered = cluster_by_chunk(good, ["session_alias"], ["file_name"], "line_pos")
        unique = clustered.dropDuplicates(["session_alias", "file_name", "_chunk", "line_pos"])
    now = F.lit(now_ns).cast("bigint") if now_ns is not None else F.unix_micros(F.current_timestamp()) * 1000
    msgs = explode_bodies(unique).select(
        F.lit(book).alias("book"),
        "session_alias",
        "direction",
        F.coalesce(F.col("ts_ns"), now).alias("ts_ns"),
        "body",
        F.col("raw_ts").alias("log_timestamp"),
        "file_name",
        "line_pos",
        "body_index",
        "_chunk",
    )
    if drop_empty:
        msgs = msgs.where("body != ''")
    numbered = assign_sequence(
        msgs,
        stream_keys=["session_alias"],
        segment_keys=["file_name"],
        segment_order=stream_order(),
        row_order=["line_pos", "body_index"],
        pos_col="line_pos",
        start=start,
        checkpoint_ranked=not deduplicated,
    )
    return numbered.withColumn("ts", ts_from_nanos("ts_ns")).select(*MESSAGE_COLUMNS)


def read_logs(
    lines: DataFrame,
    rules_df: DataFrame,
    *,
    book: str = DEFAULT_BOOK,
    now=DEFAULT_NOW,
    start: DataFrame | None = None,
    reject_mode: str = "quarantine",
) -> ReadResult:
    """Messages of every valid alias over ``lines`` (file_name, line_pos, line).

    ``now`` (ISO text, datetime or epoch ns; None = job start) times lines
    without a parsed time.  ``start`` (session_alias, start) continues each
    stream's numbering.
    """
    rules = load_rules(rules_df)
    now_ns = instant_nanos(now) if not isinstance(now, int) and now is not None else now
    parsed = parse_lines(route_files(lines, rules), rules)
    good, rejects = split_rejects(unique_parsed(parsed), reject_mode)
    messages = number_messages(good, book, now_ns, start, deduplicated=True)
    return ReadResult(messages, rejects.select(*REJECT_COLUMNS), rules)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table; a rerun leaves the same table, never a double."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back a table written from ``like``, empty or not, in its column order.

    A partitioned write of no rows leaves no data files to take a schema
    from, so the schema of the written DataFrame is given.
    """
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def run_read_logs(
    spark: SparkSession,
    lines: DataFrame,
    rules_df: DataFrame,
    out_dir: str,
    *,
    book: str = DEFAULT_BOOK,
    now=DEFAULT_NOW,
    start: DataFrame | None = None,
    invalid_utf8: DataFrame | None = None,
    reject_mode: str = "quarantine",
) -> dict[str, str]:
    """Run the batch job and write its tables under ``out_dir``.

    ``start`` (session_alias, start) continues each stream's numbering.  Invalid rules are reported (run events) and left out before any line is
    read.  Tables: ``messages`` (partitioned by book and alias), ``rejects``,
    ``corrupted_sources`` and ``run_events``.  Every table is overwritten, so a
    rerun over the same input leaves the same tables.  With ``reject_mode`` ``fail``
    a line that fails parsing stops the run before anything is written.
    """
    verdicts = check_rules(rules_df)
    result = read_logs(lines, rules_df, book=book, now=now, start=start, reject_mode=reject_mode)
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("messages", "rejects", "corrupted_sources", "run_events")}
    write_table(result.messages, paths["messages"], ["book", "session_alias"])
    write_table(result.rejects, paths["rejects"])
    rejects = spark.read.parquet(paths["rejects"])
    corrupted = err_ops.corrupted_sources(rejects, invalid_utf8)
    write_table(corrupted, paths["corrupted_sources"])
    corrupted = spark.read.parquet(paths["corrupted_sources"])
    events = err_ops.run_events([r.alias for r in result.rules], rejects, verdicts, corrupted)
    write_table(events, paths["run_events"])
    return paths
