"""Jobs over file listings, progress and positions; all files, lines and messages are made up for the test."""

import datetime as dt
import os
import time

import pytest

from tidelog.operators import files as file_ops
from tidelog.operators.errors import corrupted_sources
from tidelog.operators.rules import load_rules, rules_frame
from tidelog.plans.batch import resume_reading_job, update_positions_job
from tidelog.streaming.folder import FolderStreamJob, folder_stream, run_folder_stream, start_folder_stream

RULE = {"alias": "door", "path_filter": r"door.*\.log", "regexp": r"card (\d+)", "groups": [1]}
OFFSETS = "session_alias string, file_name string, fingerprint string, file_size long, modified_at timestamp, lines_read long"
NOON = dt.datetime(2024, 3, 4, 12, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def listing(spark, *files):
    return spark.createDataFrame([(f"file:/{n}", n, size, NOON + dt.timedelta(seconds=age)) for n, size, age in files],
                                 "path string, file_name string, length long, modification_time timestamp")


def test_progress_follows_renamed_files(spark):
    offsets = spark.createDataFrame([("door", "old.log", "aa", 5, NOON, 3), ("door", "twin.log", "bb", 5, NOON, 4), ("door", "gone.log", "cc", 5, NOON, 5),
                                     ("door", "here.log", "dd", 5, NOON, 6), ("hall", "moved.log", "dd", 5, NOON, 7)], OFFSETS)
    files = listing(spark, ("new.log", 9, 0), ("twin1.log", 9, 0), ("twin2.log", 9, 0), ("here.log", 9, 0))
    prints = spark.createDataFrame([("new.log", "aa"), ("twin1.log", "bb"), ("twin2.log", "bb"), ("here.log", "dd")], "file_name string, fingerprint string")
    assert rows(file_ops.follow_renames(offsets, files, prints)) == [
        ("door", "gone.log", None, 5), ("door", "old.log", "new.log", 3), ("door", "twin.log", None, 4), ("hall", "moved.log", "here.log", 7)]


def test_shrunk_files_are_reported_when_they_must_not_be_read_again(spark):
    offsets = spark.createDataFrame([("door", "a.log", "", 50, NOON, 3), ("door", "b.log", "", 5, NOON, 4)], OFFSETS)
    files = listing(spark, ("a.log", 9, 0), ("b.log", 9, 0))
    assert rows(file_ops.detect_truncation(files, offsets, False)) == [("door", "a.log", 50, 9, "report", 3)]
    assert rows(file_ops.detect_truncation(files, offsets, True)) == [("door", "a.log", 50, 9, "reread", 0)]


def test_files_that_no_rule_reads(spark):
    files = listing(spark, ("door.log", 1, 0), ("Door.log", 1, 0), ("my door.log", 1, 0))
    rules = load_rules(rules_frame(spark, [RULE]))
    assert [r.file_name for r in file_ops.unrouted_files(files, rules).orderBy("file_name").collect()] == ["Door.log", "my door.log"]
    assert file_ops.unrouted_files(files, []).count() == 3


def test_newest_file_keeps_its_last_line_back(spark):
    files = listing(spark, ("door1.log", 9, 0), ("door2.log", 9, 60), ("hall.log", 9, 90))
    lines = spark.createDataFrame([(n, i, "x") for n in ("door1.log", "door2.log", "hall.log") for i in (1, 2)], "file_name string, line_pos long, line string")
    late = int((NOON.timestamp() + 3600) * 1e9)
    kept = file_ops.hold_open_tail(lines, files, load_rules(rules_frame(spark, [RULE])), late, leave_last_open=True)
    assert rows(kept.select("file_name", "line_pos")) == [("door1.log", 1), ("door1.log", 2), ("door2.log", 1), ("hall.log", 1), ("hall.log", 2)]


def test_first_bad_line_of_each_damaged_file(spark):
    rejects = spark.createDataFrame([("a.log", 7, "door", "timestamp_not_found"), ("a.log", 3, "door", "timestamp_unparsable"), ("b.log", 1, "door", "group_unset")],
                                    "file_name string, line_pos long, session_alias string, error_kind string")
    found = corrupted_sources(rejects).select("file_name", "session_alias", "first_bad_line_pos", "first_error_kind", "bad_lines")
    assert rows(found) == [("a.log", "door", 3, "timestamp_unparsable", 2), ("b.log", "door", 1, "group_unset", 1)]


@pytest.fixture
def folder(spark, tmp_path):
    def put(name, data, schema):
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    rules_frame(spark, [RULE, RULE | {"alias": "hall", "path_filter": r"hall\.log"}]).write.parquet(str(tmp_path / "alias_rules.parquet"))
    put("log_lines", [("door.log", 1, "card 1 card 2"), ("hall.log", 1, "card 3")], "file_name string, line_pos long, line string")
    put("live_positions", [("desk_book", "door", 5, 40, "live")], "book string, session_alias string, last_ts_ns long, last_sequence long, last_body string")
    put("stored_messages", [("desk_book", alias, "FIRST", 9, NOON, 7, "stored", None) for alias in ("door", "hall", "roof")],
        "book string, session_alias string, direction string, sequence long, ts timestamp, ts_ns long, body string, log_timestamp string")
    return str(tmp_path)


def test_numbers_go_on_after_live_or_stored_positions(spark, folder):
    assert rows(resume_reading_job(spark, folder).select("session_alias", "sequence", "body")) == [("door", 41, "1"), ("door", 42, "2"), ("hall", 10, "3")]
    found = update_positions_job(spark, folder).select("session_alias", "last_sequence", "last_body")
    assert rows(found) == [("door", 42, "2"), ("hall", 10, "3"), ("roof", 9, "stored")]


def test_stream_looks_for_files_at_an_interval(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    (logs / "door.log").write_text("card 1\n")
    job = FolderStreamJob(str(tmp_path / "out"), rules_frame(spark, [RULE]))
    query = start_folder_stream(job, folder_stream(spark, str(logs), 10), str(tmp_path / "checkpoint"), every="1 second")
    try:
        query.processAllAvailable()
        (logs / "door2.log").write_text("card 2\n")
        time.sleep(1.1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.messages_table(spark).select("sequence", "body")) == [(1, "1"), (2, "2")]


def arrive(logs, *numbers):
    """Made-up logs that appear one after the other."""
    for n in numbers:
        (logs / f"door{n}.log").write_text(f"card {n}\n")
        os.utime(logs / f"door{n}.log", (1_700_000_000 + n, 1_700_000_000 + n))


def test_a_trigger_looks_up_its_files_without_a_job(spark, tmp_path):
    class CountingJob(FolderStreamJob):
        def take(self, batch, epoch):
            super().take(batch, epoch)
            tracker = spark.sparkContext.statusTracker()
            jobs = [tracker.getJobInfo(job) for query in spark.streams.active for job in tracker.getJobIdsForGroup(query.runId)]
            stages = [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
            tasks.append(max(stage.numTasks for stage in stages))

    tasks, logs, threshold = [], tmp_path / "logs", "spark.sql.sources.parallelPartitionDiscovery.threshold"
    logs.mkdir()
    for n in range(80):
        (logs / f"{n}.log").write_text("a line\n")
    usual = spark.conf.get(threshold)
    job = CountingJob(str(tmp_path / "out"))
    run_folder_stream(job, folder_stream(spark, str(logs), 40), str(tmp_path / "checkpoint"))
    assert len(tasks) == 2 and max(tasks) < 40  # a job that looks up files has a task for each
    assert spark.conf.get(threshold) == usual
    assert job.lines_table(spark).count() == 80


def test_catching_up_parses_many_triggers_at_once(spark, tmp_path):
    logs, job = tmp_path / "logs", FolderStreamJob(str(tmp_path / "out"), rules_frame(spark, [RULE]))
    logs.mkdir()
    for numbers in ((1, 2, 3, 4), (5, 6), ()):
        arrive(logs, *numbers)
        run_folder_stream(job, folder_stream(spark, str(logs), 1), str(tmp_path / "checkpoint"))
    assert rows(job.messages_table(spark).select("sequence", "body")) == [(n, str(n)) for n in range(1, 7)]
    assert spark.read.parquet(job.path("taken")).select("epoch").distinct().count() == 6
    assert sorted(f.name for f in (tmp_path / "out" / "messages").iterdir()) == ["epoch=0", "epoch=4"]


def test_text_taken_before_a_stop_is_parsed_once(spark, tmp_path):
    def batch(n):
        return spark.createDataFrame([(f"card {n}", f"/door{n}.log", f"door{n}.log", 0)], "line string, _path string, _name string, _block long")

    rules = rules_frame(spark, [RULE])
    FolderStreamJob(str(tmp_path / "out"), rules).take(batch(1), 0)
    job = FolderStreamJob(str(tmp_path / "out"), rules)  # as after a restart
    for _ in range(2):
        job.process(batch(2), 1)  # the second time as after a failure
    job.process(batch(3), 2)
    assert rows(job.messages_table(spark).select("file_name", "line_pos", "sequence", "body")) == [
        ("door1.log", 1, 1, "1"), ("door2.log", 1, 2, "2"), ("door3.log", 1, 3, "3")]
