"""Reports over log lines: what became of each line, and figures from metrics logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import extract, timestamps
from tidelog.operators.parse import bodies_of, error_of, evaluate_once, parse_lines, raw_ts_of, skip_bound_of, ts_ns_of
from tidelog.operators.routing import by_alias, direction_of, name_matches, route_files
from tidelog.operators.rules import Rule, load_rules, rule_by_alias
from tidelog.plans.read_logs import write_table
from tidelog.session import work_dir
from tidelog.sources import tables


def explain_lines(lines: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each distinct line and rule that takes its file: how many messages it gives, or the step that dropped it.

    ``outcome`` is ``unrouted`` (no rule takes the file; ``session_alias`` is null),
    ``no_direction``, ``no_body``, ``timestamp_not_found``, ``timestamp_unparsable``,
    ``before_bound`` or ``message``.
    """
    line, rules = F.col("line"), list(rules)
    if not rules:
        return lines.select("file_name", "line_pos", F.lit(None).cast("string").alias("session_alias"), F.lit("unrouted").alias("outcome"),
                            F.lit(0).cast("bigint").alias("messages")).distinct()
    tags = F.array_compact(F.array(*[F.when(name_matches("file_name", r.path_filter), F.lit(r.alias)) for r in rules]))
    df = lines.select("file_name", "line_pos", "line", F.explode_outer(tags).alias("session_alias"))
    df = evaluate_once(df, direction=F.when(F.col("session_alias").isNotNull(), by_alias(rules, lambda r: direction_of(line, r))))
    df = evaluate_once(df, bodies=F.when(F.col("direction").isNotNull(), by_alias(rules, lambda r: bodies_of(line, r))))
    count = F.coalesce(F.size("bodies"), F.lit(0))
    df = evaluate_once(df, count=F.greatest(count, F.lit(0)))
    df = evaluate_once(df, raw_ts=F.when(F.col("count") > 0, by_alias(rules, lambda r: raw_ts_of(line, r))))
    df = evaluate_once(df, ts_ns=by_alias(rules, lambda r: ts_ns_of(F.col("raw_ts"), r)))
    error = by_alias(rules, lambda r: error_of(F.col("raw_ts"), F.col("ts_ns"), r))
    outcome = (F.when(F.col("session_alias").isNull(), "unrouted").when(F.col("direction").isNull(), "no_direction")
               .when(F.col("count") == 0, "no_body").when(error.isNotNull(), error)
               .when(F.col("ts_ns") < by_alias(rules, skip_bound_of), "before_bound").otherwise("message"))
    key = ["file_name", "line_pos", "session_alias"]
    return df.select(*key, outcome.alias("outcome"), "count").dropDuplicates(key).select(
        *key, "outcome", F.when(F.col("outcome") == "message", F.col("count")).otherwise(0).cast("bigint").alias("messages"))


def explain_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every log line under every valid rule."""
    return explain_lines(tables.log_lines(spark, folder), load_rules(tables.alias_rules(spark, folder)))


def samples(lines: DataFrame, rule: Rule, name_header: str, value_header: str, time_format: str) -> DataFrame:
    """A row per match of the rule in its good lines: ``metric``, ``number`` and ``hour``, null where unreadable."""
    parsed = parse_lines(route_files(lines, [rule]), [rule]).where("error is null")
    headers = [h for h in rule.headers or () if h[0] in (name_header, value_header)]
    found = parsed.withColumn("rows", extract.render_matches("line", rule.regexp, headers))
    found = found.select("file_name", "line_pos", "raw_ts", "rows").dropDuplicates(["file_name", "line_pos"])
    value = F.col("row").getField(value_header)
    hour = F.expr("ns div 3600000000000 - cast(ns % 3600000000000 < 0 as int)")
    return (found.withColumn("ns", timestamps.parse_nanos("raw_ts", time_format, "UTC"))
            .select("file_name", "line_pos", "raw_ts", F.timestamp_seconds(hour * 3600).alias("hour"), F.posexplode("rows").alias("match_index", "row"))
            .select("file_name", "line_pos", "match_index", "raw_ts", "hour", F.col("row").getField(name_header).alias("metric"), value.alias("value"),
                    F.when(value.rlike(r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), value.try_cast("double")).alias("number")))


def hourly_metrics_job(
    spark: SparkSession, folder: str, alias: str = "metrics_csv", name_header: str = "Name", value_header: str = "Value",
    time_format: str = "yyyy-MM-dd'T'HH:mm:ss'Z'",
) -> DataFrame:
    """Per hour and metric: the number of samples and their smallest, largest and mean value.

    Samples without a readable time or number are written to a table of rejects.
    """
    rule = rule_by_alias(tables.alias_rules(spark, folder), alias)
    path = work_dir(spark, "hourly_metrics")
    write_table(samples(tables.log_lines(spark, folder), rule, name_header, value_header, time_format), f"{path}/samples")
    found = spark.read.parquet(f"{path}/samples")
    readable = F.col("hour").isNotNull() & F.col("number").isNotNull()
    write_table(found.where(~readable), f"{path}/rejects")
    return found.where(readable).groupBy("hour", "metric").agg(
        F.count("*").alias("samples"), F.min("number").alias("min_value"), F.max("number").alias("max_value"), F.avg("number").alias("mean_value"))
