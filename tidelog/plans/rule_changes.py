"""What rules do to the lines: directions per file, and the effect of edited rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.timestamps import instant_nanos
from tidelog.operators.messages import explode_bodies
from tidelog.operators.parse import parse_lines
from tidelog.operators.routing import by_alias, direction_of, route_files
from tidelog.operators.rules import Rule, check_rules, load_rules
from tidelog.plans.read_logs import DEFAULT_NOW, write_table
from tidelog.sources import tables

MESSAGE_KEY = ["session_alias", "file_name", "line_pos", "body_index"]


def direction_mix(lines: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per alias and file: messages of each direction, and lines that match no direction of the rule."""
    routed = route_files(lines, rules)
    key = ["session_alias", "file_name", "line_pos"]
    undirected = by_alias(rules, lambda r: direction_of("line", r)).isNull()
    # texts stay behind: only keys and counts are shuffled to drop repeated lines
    seen = routed.select(*key, F.lit("line").alias("kind"), undirected.cast("int").alias("n"))
    parsed = parse_lines(routed, rules).where("error is null").select(*key, F.col("direction").alias("kind"), F.size("bodies").alias("n"))
    rows = seen.union(parsed).dropDuplicates([*key, "kind"])
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
    return rows.groupBy("session_alias", "file_name").agg(
        total("FIRST").alias("first_messages"), total("SECOND").alias("second_messages"), total("line").alias("undirected_lines"))


def direction_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of directions in every file that a valid rule takes."""
    return direction_mix(tables.log_lines(spark, folder), load_rules(tables.alias_rules(spark, folder)))


def _messages(lines: DataFrame, rules: list[Rule], now_ns: int, side: str) -> DataFrame:
    if not rules:
        lines, rules = lines.where("false"), [Rule("", "", "")]
    parsed = parse_lines(route_files(lines, rules), rules).where("error is null")
    values = F.struct("direction", F.coalesce("ts_ns", F.lit(now_ns)).alias("ts_ns"), "body", F.col("raw_ts").alias("log_timestamp"))
    return explode_bodies(parsed).select(*MESSAGE_KEY, values.alias(side)).dropDuplicates(MESSAGE_KEY)


def preview_rule_change(
    lines: DataFrame, old_rules: DataFrame, new_rules: DataFrame, now: str = DEFAULT_NOW, rejected_path: str | None = None
) -> DataFrame:
    """Every message that edited rules would add, remove or change.

    Messages correspond by alias, file, line and place in the line.  Only
    aliases whose rule differs are parsed.  Rules that cannot be used give no
    messages; with ``rejected_path`` they are written there with the reason.
    """
    if rejected_path:
        write_table(check_rules(new_rules).where("not valid"), rejected_path)
    old, new = load_rules(old_rules), load_rules(new_rules)
    same, now_ns = set(old) & set(new), instant_nanos(now)
    before, after = (_messages(lines, [r for r in rules if r not in same], now_ns, side) for rules, side in ((old, "old"), (new, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return before.join(after, MESSAGE_KEY, "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *MESSAGE_KEY, change.alias("change"), F.col("old.body").alias("old_body"), F.col("new.body").alias("new_body"))
