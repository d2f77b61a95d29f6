"""Lines and rules that cannot be used must not stop a run; all are made up for the test."""

from tidelog.operators.files import accept_newer, order_files_by_key
from tidelog.operators.rules import rules_frame
from tidelog.plans.read_logs import read_logs, run_read_logs

RULE = {"alias": "till", "path_filter": r"till\.log", "regexp": r"sold (\w+)", "groups": [1],
        "timestamp_regexp": r"^\S+", "timestamp_format": "yyyy-MM-dd"}


def lines(spark):
    rows = [("till.log", 1, "2024-03-04 sold tea"), ("till.log", 2, "9999-12-31 sold milk"), ("till.log", 3, "0001-01-01 sold rye")]
    return spark.createDataFrame(rows, "file_name string, line_pos long, line string")


def test_far_years_are_rejected_beside_good_lines(spark):
    found = read_logs(lines(spark), rules_frame(spark, [RULE]))
    assert [r.body for r in found.messages.collect()] == ["tea"]
    assert sorted((r.line_pos, r.error_kind) for r in found.rejects.collect()) == [(2, "timestamp_unparsable"), (3, "timestamp_unparsable")]


def test_no_valid_rule_gives_no_messages(spark, tmp_path):
    broken = rules_frame(spark, [RULE | {"regexp": "("}])
    paths = run_read_logs(spark, lines(spark), broken, str(tmp_path))
    assert read_logs(lines(spark), broken).messages.count() == 0
    assert [r.type for r in spark.read.parquet(paths["run_events"]).collect()].count("Run") == 1


def test_files_without_rules_and_with_years_in_their_names(spark):
    files = spark.createDataFrame([("a-20240301.log", 1), ("a-20231231.log", 2), ("a.log", 3)], "file_name string, n int").selectExpr(
        "file_name", "file_name as path", "n as length", "timestamp_seconds(n) as modification_time")
    offsets = spark.createDataFrame([], "session_alias string, modified_at timestamp")
    assert accept_newer(files, offsets, []).count() == 0
    for pattern, order in (("uuuuMMdd", ["a.log", "a-20231231.log", "a-20240301.log"]), ("EEE", ["a-20231231.log", "a-20240301.log", "a.log"])):
        ranked = order_files_by_key(files, r"-(\d+)\.log$", "TIME", time_format=pattern)
        assert [r.file_name for r in ranked.orderBy("rank").collect()] == order
