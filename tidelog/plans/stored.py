"""Jobs over messages already stored: positions, batches, audits, repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timestamps import instant_nanos, ts_from_nanos
from tidelog.operators import batching, positions, sequence
from tidelog.operators.messages import skip_before
from tidelog.plans.read_logs import read_written, write_table
from tidelog.session import work_dir
from tidelog.sources import tables

STREAM = ["book", "session_alias"]
STORED_KEY = [*STREAM, "sequence"]
STORED_COLUMNS = ["book", "session_alias", "direction", "sequence", "ts", "ts_ns", "body", "log_timestamp"]


def unique_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Stored messages with repeated rows (equal in stream and sequence) once."""
    return tables.stored_messages(spark, folder).dropDuplicates(STORED_KEY)


def last_positions_job(spark: SparkSession, folder: str, as_of: str = "2024-03-10T00:00:00Z") -> DataFrame:
    """Each stream's last stored message at or before ``as_of``."""
    return positions.last_positions(tables.stored_messages(spark, folder), instant_nanos(as_of))


LAST_POSITIONS_SQL = """
select book, session_alias, arg_max(ts_ns, sequence) as last_ts_ns, max(sequence) as last_sequence,
       coalesce(arg_max(body, sequence), '') as last_body
from stored_messages where ts_ns <= 1710028800000000000
group by book, session_alias
"""


def resume_positions_job(spark: SparkSession, folder: str, as_of: str = "2024-03-16T00:00:00Z") -> DataFrame:
    """Where each stream resumes: its live position, else its stored one."""
    stored = positions.last_positions(tables.stored_messages(spark, folder), instant_nanos(as_of))
    return positions.resume_positions(tables.live_positions(spark, folder), stored)


RESUME_POSITIONS_SQL = """
with stored as (
  select book, session_alias, arg_max(ts_ns, sequence) as last_ts_ns, max(sequence) as last_sequence,
         coalesce(arg_max(body, sequence), '') as last_body
  from stored_messages where ts_ns <= 1710547200000000000 group by book, session_alias
), live as (select distinct book, session_alias, last_ts_ns, last_sequence, last_body from live_positions)
select book, session_alias, 'live' as source, last_ts_ns, last_sequence, last_body, last_sequence + 1 as next_sequence
from live
union all
select s.book, s.session_alias, 'stored', s.last_ts_ns, s.last_sequence, s.last_body, s.last_sequence + 1
from stored s anti join live l on s.book = l.book and s.session_alias = l.session_alias
"""


def batch_messages_job(spark: SparkSession, folder: str, max_size: int = 100) -> DataFrame:
    """Stored streams packed into ordered batches of at most ``max_size``."""
    return batching.batch_messages(unique_stored(spark, folder), max_size, first="min")


BATCH_MESSAGES_SQL = """
with m as (select distinct on (book, session_alias, sequence) * from stored_messages),
f as (select *, (sequence - min(sequence) over (partition by book, session_alias)) // 100 as batch_no from m)
select book, session_alias as session_group, batch_no, min(sequence) as first_sequence,
       max(sequence) as last_sequence, count(*)::int as size,
       list({'sequence': sequence, 'direction': direction, 'ts_ns': ts_ns, 'body': body,
             'log_timestamp': log_timestamp} order by sequence) as messages
from f group by book, session_alias, batch_no
"""


def audit_sequence_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in each stored stream's numbering."""
    gaps = sequence.sequence_gaps(tables.stored_messages(spark, folder), STREAM)
    return gaps.select(*STREAM, "after_sequence", "next_sequence", "missing")


AUDIT_SEQUENCE_GAPS_SQL = """
with d as (select distinct book, session_alias, sequence from stored_messages),
n as (select *, lead(sequence) over (partition by book, session_alias order by sequence) as nxt from d)
select book, session_alias, sequence as after_sequence, nxt as next_sequence, nxt - sequence - 1 as missing
from n where nxt > sequence + 1
"""


def dedupe_stored_messages(stored: DataFrame, out_path: str) -> DataFrame:
    """Rewrite a message table with each (book, alias, sequence) once.

    The table is written partitioned by book and alias (overwriting the
    target), then read back.
    """
    unique = stored.dropDuplicates(STORED_KEY).select(*STORED_COLUMNS)
    write_table(unique, out_path, STREAM)
    return read_written(stored.sparkSession, out_path, unique)


def dedupe_stored_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored messages repaired after a replayed write: every message once."""
    return dedupe_stored_messages(tables.stored_messages(spark, folder), work_dir(spark, "dedupe_stored_messages"))


DEDUPE_STORED_MESSAGES_SQL = """
select distinct book, session_alias, direction, sequence, ts, ts_ns, body, log_timestamp from stored_messages
"""


def fix_stored_timestamps(stored: DataFrame, fix: bool = True, step_ns: int = 0) -> DataFrame:
    """Time fixing over each stored stream in sequence order."""
    unique = stored.dropDuplicates(STORED_KEY).select(*STREAM, "sequence", "ts_ns")
    placed = sequence.assign_sequence(
        unique.withColumn("_pos", F.col("sequence")),
        stream_keys=STREAM,
        segment_keys=[],
        segment_order=[],
        row_order=["_pos"],
        pos_col="_pos",
        out_col="_place",
    ).withColumn("_place", F.col("_place") - 1)
    fixed = sequence.fix_timestamps(placed, STREAM, "_place", fix=fix, step_ns=step_ns)
    return fixed.select(
        *STREAM, "sequence", "ts_ns", "regressed", "fixed_ts_ns", ts_from_nanos("fixed_ts_ns").alias("fixed_ts")
    )


def fix_timestamps_job(spark: SparkSession, folder: str, fix: bool = True, step_ns: int = 0) -> DataFrame:
    """Flag and fix stored times that run backwards within their stream."""
    return fix_stored_timestamps(tables.stored_messages(spark, folder), fix, step_ns)


FIX_TIMESTAMPS_SQL = """
with d as (select distinct on (book, session_alias, sequence) book, session_alias, sequence, ts_ns from stored_messages),
w as (
  select *, max(ts_ns) over (partition by book, session_alias order by sequence
                             rows between unbounded preceding and 1 preceding) as prev_max,
            max(ts_ns) over (partition by book, session_alias order by sequence
                             rows between unbounded preceding and current row) as run_max
  from d)
select book, session_alias, sequence, ts_ns, coalesce(ts_ns < prev_max, false) as regressed,
       run_max as fixed_ts_ns, make_timestamp(run_max // 1000) as fixed_ts
from w
"""


def skip_before_job(spark: SparkSession, folder: str, bound: str = "2024-03-05T00:00:00Z") -> DataFrame:
    """Stored messages at or after ``bound``; untimed ones pass."""
    return skip_before(tables.stored_messages(spark, folder), bound).select(*STORED_COLUMNS)


SKIP_BEFORE_SQL = """
select book, session_alias, direction, sequence, ts, ts_ns, body, log_timestamp from stored_messages
where ts_ns is null or ts_ns >= 1709596800000000000
"""
