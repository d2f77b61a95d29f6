"""Line jobs with settings of their own, what they shuffle, and reports; all lines are made up for the test."""

from dataclasses import replace

import pytest

from tidelog.functions.timestamps import instant_nanos
from tidelog.operators.rules import load_rules, rules_frame
from tidelog.plans import batch, lines, reports

RULES = [
    {"alias": "oven", "path_filter": r"oven.*\.log", "regexp": r"(\w+)=(\d+)", "groups": [1], "direction_first": "in", "direction_second": "out",
     "timestamp_regexp": r"^\d\S+", "timestamp_format": "yyyy-MM-dd'T'HH:mm", "timestamp_zone": "UTC"},
    {"alias": "meter", "path_filter": r"meter\.log", "regexp": r"(\w+)=([^ ]+)", "join_groups": True, "timestamp_regexp": r"^\S+",
     "headers": [{"name": "Name", "template": "${1}"}, {"name": "Value", "template": "${2}"}]},
]
LINES = [
    ("oven.log", 1, "2024-03-04T10:00 in a=1 b=2"), ("oven.log", 1, "2024-03-04T10:00 in a=1 b=2"), ("oven.log", 2, "2024-03-04T25:00 out c=3"),
    ("oven.log", 3, "later out d=4"), ("oven.log", 4, "2024-03-04T10:01 a=5"), ("oven.log", 5, "2024-03-04T10:01 in"), ("oven.log", 6, None),
    ("notes.txt", 1, "in a=1"), ("meter.log", 1, "2024-03-04T10:00:00Z gas=2 gas=4.5 oil=-1e1"), ("meter.log", 2, "2024-03-04T10:59:59Z gas=x"),
    ("meter.log", 3, "now gas=7"), ("meter.log", 4, "2024-03-04T11:00:00Z gas=7"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("lines")
    spark.createDataFrame(LINES, "file_name string, line_pos long, line string").write.parquet(str(path / "log_lines.parquet"))
    rules_frame(spark, RULES).write.parquet(str(path / "alias_rules.parquet"))
    return str(path)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_own_patterns_and_headers(spark, folder):
    own = {"regexp": r"(\w)=(\d)(?= |$)", "headers": [("v", "<${2}>"), ("k", "${1}")]}
    assert rows(lines.render_fields_job(spark, folder, **own))[-2:] == [("oven.log", 4, 0, "k", "a"), ("oven.log", 4, 0, "v", "<5>")]
    assert [r for r in rows(lines.extract_records_job(spark, folder, **own)) if r[:2] == ("oven.log", 1)] == [
        ("oven.log", 1, 0, "a", "<1>"), ("oven.log", 1, 1, "b", "<2>")]
    assert ("oven.log", 3, '"k";"v"\n"d";"<4>"') in rows(lines.join_groups_job(spark, folder, join_delimiter=";", **own))
    found = rows(lines.extract_timestamp_job(spark, folder, timestamp_regexp="[a-z]+ out"))
    assert [r for r in found if r[3]] == [("oven.log", 3, "later out", True)] and len(found) == len(LINES) - 1


def test_matching_lines_and_their_messages(spark, folder):
    assert rows(lines.keep_matching_job(spark, folder).where("session_alias = 'oven'")) == [
        ("oven.log", 1, "oven", "FIRST"), ("oven.log", 2, "oven", "SECOND"), ("oven.log", 3, "oven", "SECOND")]
    messages = lines.to_messages_job(spark, folder, "oven").select("line_pos", "body_index", "body", "body_bytes", "properties", "direction")
    assert rows(messages.drop("properties")) == [(1, 0, "a", b"a", "FIRST"), (1, 1, "b", b"b", "FIRST")]
    assert {str(r.properties) for r in messages.collect()} == {"{'logTimestamp': '2024-03-04T10:00'}"}


@pytest.mark.parametrize("job", [lines.classify_direction_job, lines.keep_matching_job, lines.extract_groups_job, lines.extract_all_groups_job,
                                 lambda *a: lines.parse_alias_job(*a, "oven"), lambda *a: lines.render_fields_job(*a, "meter"),
                                 lambda *a: lines.join_groups_job(*a, "meter"), lambda *a: lines.extract_timestamp_job(*a, "oven")])
def test_whole_lines_are_not_shuffled(spark, folder, job):
    plan = job(spark, folder)._jdf.queryExecution().optimizedPlan()
    # below the step that drops repeats, the text is read; nothing above it, and no group of it, names the text
    dropped = [line for line in plan.toString().splitlines() if "Aggregate" in line]
    assert dropped and not any(" line#" in line or "first(line#" in line for line in dropped)


def test_failing_lines_can_stop_the_job(spark, folder):
    assert [r[:3] + r[4:5] for r in rows(batch.split_rejects_job(spark, folder))] == [
        ("oven.log", 2, "oven", "timestamp_unparsable"), ("oven.log", 3, "oven", "timestamp_not_found")]
    with pytest.raises(Exception, match="line rejected"):
        batch.split_rejects_job(spark, folder, mode="fail")
    summary = rows(batch.reject_summary_job(spark, folder))
    assert summary == [("oven", "timestamp_not_found", 1, 1, "oven.log", "oven.log"), ("oven", "timestamp_unparsable", 1, 1, "oven.log", "oven.log")]


def test_outcome_of_every_line(spark, folder):
    found = {r[:2]: r[2:] for r in rows(reports.explain_lines_job(spark, folder).na.fill("", ["session_alias"]))}
    assert [found["oven.log", n] for n in range(1, 7)] == [("oven", outcome, n) for outcome, n in (
        ("message", 2), ("timestamp_unparsable", 0), ("timestamp_not_found", 0), ("no_direction", 0), ("no_body", 0), ("no_direction", 0))]
    assert found["notes.txt", 1] == ("", "unrouted", 0) and found["meter.log", 1] == ("meter", "message", 1)
    table = spark.read.parquet(f"{folder}/log_lines.parquet")
    assert {r.outcome for r in reports.explain_lines(table, []).collect()} == {"unrouted"}
    late = [replace(load_rules(rules_frame(spark, RULES[:1]))[0], skip_before_ns=instant_nanos("2024-03-05T00:00:00Z"))]
    assert reports.explain_lines(table, late).where("outcome = 'before_bound'").count() == 1


def test_hourly_figures(spark, folder):
    found = [(str(r[0]), *r[1:]) for r in rows(reports.hourly_metrics_job(spark, folder, "meter"))]
    assert [(hour[11:13], *rest) for hour, *rest in found] == [("10", "gas", 2, 2.0, 4.5, 3.25), ("10", "oil", 1, -10.0, -10.0, -10.0), ("11", "gas", 1, 7.0, 7.0, 7.0)]
