"""Whole jobs: reruns, incremental progress, reject modes."""

import tempfile

import pytest
from pyspark.errors import PySparkException

from tidelog.operators.messages import MESSAGE_SCHEMA
from tidelog.plans.batch import rejects_of
from tidelog.plans.files import OFFSET_COLUMNS, run_read_logs_incremental
from tidelog.plans.read_logs import run_read_logs
from tidelog.sources import tables


def table_rows(spark, path):
    return sorted(spark.read.parquet(path).collect())


def test_rerun_leaves_the_same_tables(spark, small):
    out = tempfile.mkdtemp(prefix="tidelog-rerun-")
    lines, rules = tables.log_lines(spark, small), tables.alias_rules(spark, small)
    first = run_read_logs(spark, lines, rules, out)
    before = {name: table_rows(spark, path) for name, path in first.items()}
    second = run_read_logs(spark, lines, rules, out)
    assert {name: table_rows(spark, path) for name, path in second.items()} == before
    events = spark.read.parquet(first["run_events"])
    assert events.select("event_id").distinct().count() == events.count()


def test_second_incremental_run_reads_nothing(spark, small):
    first = run_read_logs_incremental(spark, small, tempfile.mkdtemp(prefix="tidelog-inc-"))
    progress = spark.read.parquet(first["read_offsets"]).select(*OFFSET_COLUMNS)
    second = run_read_logs_incremental(spark, small, tempfile.mkdtemp(prefix="tidelog-inc-"), offsets=progress)
    assert spark.read.schema(MESSAGE_SCHEMA).parquet(second["messages"]).count() == 0
    assert table_rows(spark, second["read_offsets"]) == table_rows(spark, first["read_offsets"])


def test_runs_into_one_folder_add_up(spark, small, tmp_path):
    out = str(tmp_path / "incremental")
    first = run_read_logs_incremental(spark, small, out)
    before = spark.read.schema(MESSAGE_SCHEMA).parquet(first["messages"]).count()
    second = run_read_logs_incremental(spark, small, out)
    assert before > 0 and spark.read.schema(MESSAGE_SCHEMA).parquet(second["messages"]).count() == 0
    assert spark.read.schema(MESSAGE_SCHEMA).parquet(first["messages"]).count() == before


def test_incremental_skips_lines_already_read(spark, small):
    paths = run_read_logs_incremental(spark, small, tempfile.mkdtemp(prefix="tidelog-inc-"))
    got = spark.read.parquet(paths["messages"])
    offsets = tables.read_offsets(spark, small)
    files = tables.log_files(spark, small)
    unshrunk = offsets.join(files.select("file_name", "length"), "file_name").where("length >= file_size")
    overlap = got.join(unshrunk, ["session_alias", "file_name"]).where("line_pos <= lines_read")
    assert overlap.count() == 0


def test_fail_mode_stops_on_rejects(spark, small):
    assert rejects_of(spark, small).count() > 0
    with pytest.raises(PySparkException, match="line rejected"):
        rejects_of(spark, small, mode="fail")


def test_two_incremental_runs_equal_one_full_run(spark, small):
    from pyspark.sql import functions as F

    from tidelog.plans.files import read_logs_incremental

    empty = tables.read_offsets(spark, small).limit(0)
    everything = tables.log_lines(spark, small)
    head = everything.where(F.col("line_pos") <= 40)
    key = ["session_alias", "file_name", "line_pos", "body_index", "direction", "body", "ts_ns"]

    first, _, progress, _ = read_logs_incremental(spark, small, offsets=empty, lines=head)
    first_rows = first.select(*key).collect()
    progress = spark.createDataFrame(progress.collect(), progress.schema)
    second, _, _, _ = read_logs_incremental(spark, small, offsets=progress, lines=everything)
    whole, _, _, _ = read_logs_incremental(spark, small, offsets=empty, lines=everything)
    assert sorted(first_rows + second.select(*key).collect()) == sorted(whole.select(*key).collect())
