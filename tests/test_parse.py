"""Parsing of timestamped application lines, rule checks and routing."""

from pyspark.sql import functions as F

from tidelog.functions.timestamps import instant_nanos
from tidelog.operators.parse import parse_lines
from tidelog.operators.routing import check_aliases, route_files
from tidelog.operators.rules import check_rules, load_rules, rules_frame

# made-up application log lines: a time, a direction verb and a FIX-like payload
LINE_IN = (
    "2023-11-08 04:15:26.120450007 GATE7 DEBUG session - incoming from desk: "
    "ord Quote={ Leg={ Side=buy } }"
)
LINE_OUT = LINE_IN.replace("incoming", "outgoing")

FIX_RULE = {
    "alias": "fix",
    "path_filter": r"app-.*\.log",
    "regexp": r"ord ([A-Za-z]+=\{.*\})",
    "groups": [1],
    "direction_first": "incoming",
    "direction_second": "outgoing",
    "timestamp_regexp": r"^20.+?(?= GATE)",
    "timestamp_format": "yyyy-MM-dd HH:mm:ss.SSSSSSSSS",
    "timestamp_zone": "+00:00",
}


def parse(spark, rule, lines):
    rules = load_rules(rules_frame(spark, [rule]), valid_only=False)
    df = spark.createDataFrame(
        [("app-1.log", i + 1, line, rule["alias"]) for i, line in enumerate(lines)],
        "file_name string, line_pos bigint, line string, session_alias string",
    )
    return parse_lines(df, rules).orderBy("line_pos").collect()


def test_directions_body_and_nanosecond_time(spark):
    rows = parse(spark, FIX_RULE, [LINE_IN, LINE_OUT])
    assert [r.direction for r in rows] == ["FIRST", "SECOND"]
    assert rows[0].bodies == ["Quote={ Leg={ Side=buy } }"]
    assert rows[0].raw_ts == "2023-11-08 04:15:26.120450007"
    assert rows[0].ts_ns == 1699416926120450007
    assert rows[0].error is None


def test_line_with_both_verbs_is_first(spark):
    rows = parse(spark, FIX_RULE, [LINE_IN.replace("incoming", "incoming/outgoing")])
    assert rows[0].direction == "FIRST"


def test_bad_format_and_missing_time_are_errors(spark):
    assert parse(spark, {**FIX_RULE, "timestamp_format": "123"}, [LINE_IN])[0].error == "timestamp_unparsable"
    rows = parse(spark, {**FIX_RULE, "timestamp_regexp": "3012.*"}, [LINE_IN])
    assert rows[0].error == "timestamp_not_found" and rows[0].ts_ns is None


def test_skip_before_bound(spark):
    rule = {**FIX_RULE, "regexp": ".+", "groups": [0], "direction_first": None, "direction_second": None}
    after = {**rule, "skip_before": _ts("2023-11-08T04:15:27Z")}
    before = {**rule, "skip_before": _ts("2023-11-08T04:15:25Z")}
    assert parse(spark, after, [LINE_IN]) == []
    rows = parse(spark, before, [LINE_IN])
    assert rows[0].bodies == [LINE_IN] and rows[0].direction == "FIRST"


def test_bound_equal_kept_one_nanosecond_earlier_dropped(spark):
    rule = {**FIX_RULE, "timestamp_format": "yyyy-MM-dd HH:mm:ss.SSSSSSSSS"}
    line = LINE_IN.replace(".120450007", ".000000000")
    rows = parse(spark, {**rule, "skip_before": _ts("2023-11-08T04:15:26Z")}, [line])
    assert len(rows) == 1
    line_early = LINE_IN.replace("04:15:26.120450007", "04:15:25.999999999")
    assert parse(spark, {**rule, "skip_before": _ts("2023-11-08T04:15:26Z")}, [line_early]) == []


def test_line_without_body_or_time_is_dropped_not_rejected(spark):
    assert parse(spark, FIX_RULE, ["incoming nothing here"]) == []


def _ts(text):
    import datetime as dt

    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def test_check_rules_reasons(spark):
    base = {"alias": "a", "path_filter": "x", "regexp": "(a)", "join_groups": False}
    rules = [
        {**base, "alias": "ok"},
        {**base, "alias": "regex", "regexp": "(a"},
        {**base, "alias": "group", "groups": [2]},
        {**base, "alias": "fmt", "timestamp_format": "yyyy"},
        {**base, "alias": "headers", "join_groups": True},
        {**base, "alias": "delim", "join_groups": True, "join_delimiter": ";;",
         "headers": [{"name": "h", "template": "${1}"}]},
        {**base, "alias": "pattern", "timestamp_regexp": ".*", "timestamp_format": "EEE yyyy"},
        {**base, "alias": "tmpl", "join_groups": True, "headers": [{"name": "h", "template": "${zz}"}]},
    ]
    got = {r.alias: r.reason for r in check_rules(rules_frame(spark, rules)).collect()}
    assert got == {
        "ok": None, "regex": "bad_regex", "group": "unknown_group", "fmt": "format_without_regexp",
        "headers": "joined_without_headers", "delim": "bad_delimiter", "pattern": "bad_pattern",
        "tmpl": "unknown_group",
    }


def test_routing_whole_name_and_shared_files(spark):
    rules = load_rules(rules_frame(spark, [
        {"alias": "a", "path_filter": r"x.*\.log", "regexp": ".*"},
        {"alias": "b", "path_filter": r"x-1\.log", "regexp": ".*"},
    ]))
    lines = spark.createDataFrame(
        [("x-1.log", 1, "l"), ("x.log.1", 1, "l"), ("X-1.log", 1, "l")], "file_name string, line_pos bigint, line string"
    )
    got = sorted((r.file_name, r.session_alias) for r in route_files(lines, rules).collect())
    assert got == [("x-1.log", "a"), ("x-1.log", "b")]


def test_unknown_alias_is_error(spark):
    rules = load_rules(rules_frame(spark, [{"alias": "gw", "path_filter": "x", "regexp": ".*"}]))
    tagged = spark.createDataFrame([("gw",), ("GW",), (" gw",), (None,)], "session_alias string")
    got = [(r.accepted, r.error_kind) for r in check_aliases(tagged, rules).collect()]
    assert got == [(True, None), (False, "unknown_alias"), (False, "unknown_alias"), (False, "unknown_alias")]


def test_given_rules_verdicts(spark, medium):
    got = {r.alias: r.reason for r in check_rules(spark.read.parquet(f"{medium}/alias_rules.parquet")).collect()}
    assert got["legacy_dump"] == "unknown_group"
    assert got["retired_feed"] == "format_without_regexp"
    assert got["gw_fix"] is None and got["metrics_tsv"] is None
    assert instant_nanos("2024-03-05T00:00:00Z") == 1709596800000000000
    assert F is not None
