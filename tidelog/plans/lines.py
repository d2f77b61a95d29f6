"""Line-level jobs: routing, direction, extraction and time, one report each.

Each function takes a Spark session and the folder of input tables and
returns a lazy DataFrame.  Rules come from ``alias_rules``; single-rule jobs
take the alias (or an explicit pattern) as a parameter.

Repeated lines count once.  They are dropped after extraction, so that only what
was extracted is shuffled, never whole lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import extract, timestamps
from tidelog.functions.regex import run_start_hint
from tidelog.operators import routing
from tidelog.operators.messages import to_messages
from tidelog.operators.parse import parse_lines
from tidelog.operators.rules import Rule, check_rules, load_rules, rule_by_alias, rule_verdicts
from tidelog.operators.sequence import assign_sequence, cluster_by_chunk
from tidelog.sources import tables

LINE_KEY = ["file_name", "line_pos"]


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``log_lines`` with repeated rows counted once (rows equal in key are copies)."""
    return tables.log_lines(spark, folder).dropDuplicates(LINE_KEY)


def compiling_rules(spark: SparkSession, folder: str) -> list[Rule]:
    """Every rule whose patterns compile, valid or not."""
    return [rule for rule, reason in rule_verdicts(tables.alias_rules(spark, folder)) if reason != "bad_regex"]


def route_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct line with every alias whose path filter takes its file."""
    rules = compiling_rules(spark, folder)
    return once(routing.route_files(tables.log_lines(spark, folder), rules))


def once(df: DataFrame, *columns: str) -> DataFrame:
    """The key of each line and these columns, repeated lines dropped."""
    alias = ["session_alias"] if "session_alias" in df.columns else []
    return df.select(*LINE_KEY, *alias, *columns).dropDuplicates([*LINE_KEY, *alias])


def _classified(spark: SparkSession, folder: str) -> tuple[DataFrame, list[Rule]]:
    rules = compiling_rules(spark, folder)
    routed = routing.route_files(tables.log_lines(spark, folder), rules)
    return routing.classify_direction(routed, rules), rules


def classify_direction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Routed lines with their direction; lines matching no direction dropped."""
    classified, _ = _classified(spark, folder)
    return once(classified, "direction")


def keep_matching_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classified lines holding at least one match of their alias's body regex."""
    classified, rules = _classified(spark, folder)
    return once(routing.keep_matching(classified, rules), "direction")


def parse_alias(spark: SparkSession, folder: str, alias: str = "gw_fix", *, apply_skip: bool = True) -> DataFrame:
    """One alias end to end, errors kept: the engine's per-line table."""
    rule = rule_by_alias(tables.alias_rules(spark, folder), alias)
    routed = routing.route_files(tables.log_lines(spark, folder), [rule])
    return once(parse_lines(routed, [rule], apply_skip=apply_skip), "direction", "bodies", "raw_ts", "ts", "ts_ns", "error")


def parse_alias_job(spark: SparkSession, folder: str, alias: str = "gw_fix") -> DataFrame:
    return parse_alias(spark, folder, alias)


def to_messages_job(spark: SparkSession, folder: str, alias: str = "gw_fix", book: str = "desk_book") -> DataFrame:
    """Messages of one alias's good lines, raw time as a property."""
    parsed = parse_alias(spark, folder, alias).where(F.col("error").isNull())
    return to_messages(parsed, book)


def _text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.log_lines(spark, folder).where(F.col("line").isNotNull())


def extract_groups_job(
    spark: SparkSession, folder: str, regexp: str = r"fix (\w+=\{.*\})", groups: list[int] | None = None
) -> DataFrame:
    """Listed groups of every match of ``regexp`` in each distinct line."""
    groups = groups or [1]
    return once(_text_lines(spark, folder).withColumn("bodies", extract.extract_groups("line", regexp, groups)), "bodies")


def extract_all_groups_job(spark: SparkSession, folder: str, regexp: str = r"(\w+)=(\w+)") -> DataFrame:
    """Group 0 and every capturing group of every match."""
    return once(_text_lines(spark, folder).withColumn("bodies", extract.extract_all_groups("line", regexp)), "bodies")


def strict_groups_job(
    spark: SparkSession,
    folder: str,
    regexp: str = r"(incoming|outgoing)(/incoming|/outgoing)? fix message",
    groups: list[int] | None = None,
) -> DataFrame:
    """Lines with a match; ``group_unset`` when a listed group did not take part."""
    groups = groups or [1, 2]
    lines = _text_lines(spark, folder).where(F.col("line").rlike(run_start_hint(regexp)))
    unset = extract.unset_group_in_any_match("line", regexp, groups)
    bodies = extract.extract_groups("line", regexp, groups)
    return once(lines.withColumns({
        "bodies": F.when(unset, F.lit(None)).otherwise(bodies), "error_kind": F.when(unset, F.lit("group_unset"))}), "bodies", "error_kind")


def _rule(spark: SparkSession, folder: str, alias: str, **own) -> Rule:
    """The alias's rule with the caller's own settings in place of those that are given."""
    own = {name: value for name, value in own.items() if value is not None}
    if {"regexp", "headers"} <= own.keys() or "timestamp_regexp" in own:
        return Rule(**{"alias": alias, "path_filter": "", "regexp": ""} | own)
    return replace(rule_by_alias(tables.alias_rules(spark, folder), alias), **own)


def _matches(spark: SparkSession, folder: str, rule: Rule, headers: Sequence[tuple[str, str]]) -> DataFrame:
    """``match_index`` and a ``row`` of rendered headers for each match in a distinct line."""
    rows = extract.render_matches("line", rule.regexp, headers)
    return once(_text_lines(spark, folder).withColumn("rows", rows), "rows").select(*LINE_KEY, F.posexplode("rows").alias("match_index", "row"))


def render_fields_job(
    spark: SparkSession, folder: str, alias: str = "metrics_tsv", *, regexp: str | None = None,
    headers: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """Per line, match and header: the header's template filled from the match; by default those of the alias's rule."""
    rule = _rule(spark, folder, alias, regexp=regexp, headers=headers)
    headers = list(rule.headers or ())
    per_header = F.array(
        *[F.struct(F.lit(name).alias("header"), F.col("row").getField(name).alias("value")) for name, _ in headers]
    )
    return _matches(spark, folder, rule, headers).select(*LINE_KEY, "match_index", F.inline(per_header))


def join_groups_job(
    spark: SparkSession, folder: str, alias: str = "metrics_csv", *, regexp: str | None = None,
    headers: Sequence[tuple[str, str]] | None = None, join_delimiter: str | None = None,
) -> DataFrame:
    """One CSV body per line with a match: header row, then a row per match."""
    rule = _rule(spark, folder, alias, regexp=regexp, headers=headers, join_delimiter=join_delimiter)
    body = extract.join_groups("line", rule.regexp, list(rule.headers or ()), rule.delimiter)
    return once(_text_lines(spark, folder).withColumn("body", body), "body").where(F.col("body").isNotNull())


def extract_records_job(
    spark: SparkSession, folder: str, alias: str = "metrics_tsv", *, regexp: str | None = None,
    headers: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """A row per match and a column per header (sorted by name)."""
    rule = _rule(spark, folder, alias, regexp=regexp, headers=headers)
    headers = sorted(rule.headers or (), key=lambda h: h[0])
    return _matches(spark, folder, rule, headers).select(*LINE_KEY, "match_index", *[F.col("row").getField(n).alias(n) for n, _ in headers])


def extract_timestamp_job(spark: SparkSession, folder: str, alias: str = "gw_fix", *, timestamp_regexp: str | None = None) -> DataFrame:
    """Raw time text of each distinct line: first match of the time regex."""
    rule = _rule(spark, folder, alias, timestamp_regexp=timestamp_regexp)
    raw = timestamps.find_timestamp("line", rule.timestamp_regexp)
    return once(tables.log_lines(spark, folder).withColumn("raw_ts", raw), "raw_ts").withColumn("found", F.col("raw_ts").isNotNull())


def _raw_times(spark: SparkSession, folder: str, rule: Rule) -> DataFrame:
    routed = routing.route_files(tables.log_lines(spark, folder), [rule])
    raw = timestamps.find_timestamp("line", rule.timestamp_regexp)
    return once(routed.withColumn("raw_ts", raw), "raw_ts").where(F.col("raw_ts").isNotNull())


def parse_timestamp_job(spark: SparkSession, folder: str, alias: str = "gw_fix") -> DataFrame:
    """Raw times of an alias's lines read as local date-times, nanoseconds kept."""
    rule = _rule(spark, folder, alias)
    local = timestamps.local_nanos("raw_ts", rule.timestamp_format)
    return _raw_times(spark, folder, rule).select(
        *LINE_KEY, "raw_ts", local.alias("local_ns")
    ).select(*LINE_KEY, "raw_ts", timestamps.ntz_from_nanos("local_ns").alias("local_ts"), "local_ns")


def apply_zone_job(spark: SparkSession, folder: str, alias: str = "app_events") -> DataFrame:
    """Local times of an alias's lines turned into instants at its zone."""
    rule = _rule(spark, folder, alias)
    ns = timestamps.parse_nanos("raw_ts", rule.timestamp_format, rule.timestamp_zone)
    return (
        _raw_times(spark, folder, rule)
        .select(*LINE_KEY, ns.alias("ts_ns"))
        .where(F.col("ts_ns").isNotNull())
        .select(*LINE_KEY, timestamps.ts_from_nanos("ts_ns").alias("ts"), "ts_ns")
    )


def check_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule's verdict before any line is read."""
    return check_rules(tables.alias_rules(spark, folder))


def check_aliases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shipped lines whose alias has no rule are errors."""
    rules = load_rules(tables.alias_rules(spark, folder), valid_only=False)
    shipped = tables.shipped_lines(spark, folder).dropDuplicates(["shipped_id", "received_at"])
    return routing.check_aliases(shipped, rules).select(
        "shipped_id", "received_at", "session_alias", "accepted", "error_kind"
    )


# The flagship rule: key=value bodies of audit files since 8 March.
FLAGSHIP_RULE = Rule(
    alias="audit_kv",
    path_filter=r"audit-.*\.log",
    regexp=r"(\w+)=(\w+)",
    groups=(0,),
    timestamp_regexp=r"(?<=ts=)[^ ]*",
    timestamp_format="yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    timestamp_zone="UTC",
    skip_before_ns=timestamps.instant_nanos("2024-03-08T00:00:00Z"),
)


def alias_messages(lines: DataFrame, rule: Rule) -> DataFrame:
    """One alias's timed messages since its bound, numbered 1, 2, ... in
    ``file_name, line_pos, body_index`` order; lines with time errors left out."""
    parsed = parse_lines(routing.route_files(lines, [rule]), [rule]).where(F.col("error").isNull())
    clustered = cluster_by_chunk(parsed, ["session_alias"], ["file_name"], "line_pos")
    unique = clustered.dropDuplicates(["session_alias", "file_name", "_chunk", "line_pos"])
    msgs = unique.select(
        "session_alias", "direction", "ts_ns", "file_name", "line_pos", "_chunk",
        F.posexplode("bodies").alias("body_index", "body"),
    )
    numbered = assign_sequence(
        msgs,
        stream_keys=["session_alias"],
        segment_keys=["file_name"],
        segment_order=["file_name"],
        row_order=["line_pos", "body_index"],
        pos_col="line_pos",
    )
    return numbered.select(
        "session_alias", "direction", "sequence", timestamps.ts_from_nanos("ts_ns").alias("ts"),
        "body", "file_name", "line_pos", "body_index",
    )


def flagship_alias_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit key=value messages since 8 March with direction, time and sequence."""
    return alias_messages(tables.log_lines(spark, folder), FLAGSHIP_RULE)


FLAGSHIP_ALIAS_MESSAGES_SQL = r"""
with lines as (
  select distinct file_name, line_pos, line from log_lines
  where regexp_full_match(file_name, 'audit-.*\.log') and line is not null
), timed as (
  select *, try_strptime(regexp_extract(line, 'ts=([^ ]*)', 1), '%Y-%m-%dT%H:%M:%S.%gZ') as t
  from lines where regexp_matches(line, 'ts=')
), bodies as (
  select file_name, line_pos, t,
         unnest(regexp_extract_all(line, '(\w+)=(\w+)', 0)) as body,
         generate_subscripts(regexp_extract_all(line, '(\w+)=(\w+)', 0), 1) - 1 as body_index
  from timed where t is not null and t >= timestamp '2024-03-08 00:00:00'
)
select 'audit_kv' as session_alias, 'FIRST' as direction,
       row_number() over (order by file_name, line_pos, body_index) as sequence,
       t as ts, body, file_name, line_pos, body_index
from bodies
"""


ROUTE_FILES_SQL = r"""
select l.file_name, l.line_pos, r.alias as session_alias
from (select distinct file_name, line_pos from log_lines) l
join alias_rules r on regexp_full_match(l.file_name, r.path_filter)
"""

CLASSIFY_DIRECTION_SQL = r"""
with l as (select distinct on (file_name, line_pos) file_name, line_pos, line from log_lines),
d as (
  select l.file_name, l.line_pos, r.alias as session_alias,
         case when r.direction_first is null and r.direction_second is null then 'FIRST'
              when r.direction_first is not null and regexp_matches(l.line, r.direction_first) then 'FIRST'
              when r.direction_second is not null and regexp_matches(l.line, r.direction_second) then 'SECOND'
         end as direction
  from l join alias_rules r on regexp_full_match(l.file_name, r.path_filter))
select * from d where direction is not null
"""

# the time regex of the gw_fix rule, stated as a literal
EXTRACT_TIMESTAMP_SQL = r"""
select distinct on (file_name, line_pos) file_name, line_pos,
       case when regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{9}')
            then regexp_extract(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{9}', 0) end as raw_ts,
       coalesce(regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{9}'), false) as found
from log_lines
"""

CHECK_ALIASES_SQL = r"""
with s as (select distinct on (shipped_id, received_at) shipped_id, received_at, session_alias from shipped_lines),
k as (select s.*, coalesce(s.session_alias in (select alias from alias_rules), false) as accepted from s)
select shipped_id, received_at, session_alias, accepted,
       case when accepted then null else 'unknown_alias' end as error_kind
from k
"""
