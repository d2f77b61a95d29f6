"""Jobs that keep a message store going; all lines and messages are made up for the test."""

import datetime as dt

import pytest

from tidelog.operators.batching import batch_messages
from tidelog.operators.messages import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from tidelog.operators.rules import rules_frame
from tidelog.plans import store
from tidelog.plans.files import finished_runs
from tidelog.plans.read_logs import run_read_logs

RULE = {"alias": "till", "path_filter": r"till.*\.log", "regexp": r"sold (\w*)", "groups": [1],
        "timestamp_regexp": r"^\S+", "timestamp_format": "yyyy-MM-dd", "timestamp_zone": "UTC"}
DAY = 86_400_000_000_000
MARCH = 19783 * DAY  # 2024-03-01


def message(alias, sequence, ns, body="old", book="desk_book"):
    return book, alias, "FIRST", sequence, dt.datetime.fromtimestamp(ns // 10**9, dt.timezone.utc), ns, body, None


@pytest.fixture
def folder(spark, tmp_path):
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))

    lines = [("till.log", 1, "2024-03-01 sold tea"), ("till.log", 2, "2024-03-06 sold rye"), ("till.log", 3, "2024-03-02 sold oil"),
             ("till.log", 4, "2024-03-08 sold "), ("till.log", 5, "soon sold nuts"), ("till.log", 6, "2024-03-09 sold jam")]
    put("log_lines", lines, "file_name string, line_pos long, line string")
    when = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)
    put("log_files", [("file:/till.log", "till.log", 500, when)], "path string, file_name string, length long, modification_time timestamp")
    put("read_offsets", [("till", "till.log", "", 20, when, 1)],
        "session_alias string, file_name string, fingerprint string, file_size long, modified_at timestamp, lines_read long")
    rows = [message("till", 7, MARCH + 4 * DAY), message("till", 7, MARCH + 4 * DAY), message("till", 5, MARCH + 9 * DAY),
            message("door", 1, MARCH), message("till", 3, MARCH, book="other")]
    put("stored_messages", rows, store.STORE_SCHEMA)
    rules_frame(spark, [RULE]).write.parquet(str(tmp_path / "alias_rules.parquet"))
    return str(tmp_path)


def rows_of(df):
    return sorted((r.book, r.session_alias, r.sequence, r.ts_ns, r.body) for r in df.collect())


def test_store_goes_on_after_its_last_messages(spark, folder):
    added = store.extend_store_job(spark, folder)
    assert added.columns == MESSAGE_COLUMNS
    # the second line runs behind the first and takes its time; the empty body gives no message
    assert [r[2:] for r in rows_of(added)] == [(8, MARCH + 5 * DAY, "rye"), (9, MARCH + 5 * DAY, "oil"), (10, MARCH + 8 * DAY, "jam")]


def test_own_times_and_empty_bodies_on_request(spark, folder, tmp_path):
    paths = store.extend_store(spark, folder, str(tmp_path / "added"), fix=False, drop_empty=False)
    added = spark.read.schema(MESSAGE_SCHEMA).parquet(paths["messages"])
    assert [r[2:] for r in rows_of(added)] == [
        (8, MARCH + 5 * DAY, "rye"), (9, MARCH + DAY, "oil"), (10, MARCH + 7 * DAY, ""), (11, MARCH + 8 * DAY, "jam")]


def test_stopped_run_is_done_again_and_a_repeated_one_adds_nothing(spark, folder, tmp_path, monkeypatch):
    added = str(tmp_path / "added")
    whole = store.last_positions

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store, "last_positions", lambda df: stop() if "file_name" in df.columns else whole(df))
        with pytest.raises(RuntimeError):
            store.extend_store(spark, folder, added)
    assert finished_runs(spark, added) == 0
    store.extend_store(spark, folder, added)
    first = rows_of(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{added}/messages"))
    assert [r[2] for r in first] == [8, 9, 10]
    positions = {(r.book, r.session_alias): r.last_sequence for r in spark.read.parquet(f"{added}/positions/run=1").collect()}
    assert positions == {("desk_book", "till"): 10, ("desk_book", "door"): 1, ("other", "till"): 3}
    store.extend_store(spark, folder, added)
    assert finished_runs(spark, added) == 2
    assert rows_of(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{added}/messages")) == first


def test_one_stream_is_replaced(spark, folder, tmp_path):
    path = str(tmp_path / "store")
    stored = spark.read.parquet(f"{folder}/stored_messages.parquet")
    stored.write.partitionBy("book", "session_alias").parquet(path)
    others = [("desk_book", "door", 1, MARCH, "old"), ("other", "till", 3, MARCH, "old")]
    kept = {p.name for p in tmp_path.glob("store/*/session_alias=door/*")}
    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    for _ in range(2):
        rejects = store.reprocess_alias(spark, lines, rules_frame(spark, [RULE]), path, "till")
        assert [r[2:] for r in rows_of(store.read_store(spark, path)) if r[:2] == ("desk_book", "till")] == [
            (1, MARCH, "tea"), (2, MARCH + 5 * DAY, "rye"), (3, MARCH + DAY, "oil"), (4, MARCH + 7 * DAY, ""), (5, MARCH + 8 * DAY, "jam")]
        assert [r.line_pos for r in rejects.collect()] == [5]
    before = rows_of(store.read_store(spark, path))
    for rules in ([RULE | {"regexp": "("}], [RULE | {"alias": "tills"}]):
        with pytest.raises(ValueError):
            store.reprocess_alias(spark, lines, rules_frame(spark, rules), path, "till")
    assert rows_of(store.read_store(spark, path)) == before
    store.reprocess_alias(spark, lines, rules_frame(spark, [RULE | {"regexp": r"bought (\w+)"}]), path, "till")
    assert rows_of(store.read_store(spark, path)) == others
    assert {p.name for p in tmp_path.glob("store/*/session_alias=door/*")} == kept


def test_marks_in_folder_names(spark, tmp_path):
    row = message("a=b/c 50%", 1, MARCH, book="d:e")
    spark.createDataFrame([row], store.STORE_SCHEMA).write.partitionBy("book", "session_alias").parquet(str(tmp_path / "s"))
    assert spark.read.parquet(store.stream_folder(str(tmp_path / "s"), "d:e", "a=b/c 50%")).count() == 1


def test_lost_messages_are_found_and_published_once(spark, tmp_path):
    rows = [(*message(alias, n, MARCH + n), "f", n, 0) for alias, count in (("a", 2500), ("b", 30), ("c", 5)) for n in range(1, count + 1)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    batches = batch_messages(messages.where("not (session_alias = 'b' and sequence = 15)"), 10, first=1)
    path = str(tmp_path / "batches")
    stored = batches.where("session_group != 'c' and batch_no not in (3, 102, 249)")
    stored.union(stored.where("batch_no = 5")).write.partitionBy("book", "session_group").parquet(path)
    lost = {("a", n) for k in (3, 102, 249) for n in range(10 * k + 1, 10 * k + 11)} | {("b", 15)} | {("c", n) for n in range(1, 6)}

    def read():
        return spark.read.schema(batches.schema).parquet(path)

    assert {(r.session_alias, r.sequence) for r in store.republish_lost(messages, read(), path, 10).collect()} == lost
    assert read().agg({"size": "max"}).first()[0] <= 10
    assert store.republish_lost(messages, read(), path, 10).count() == 0
    assert store.lost_messages(messages, read().limit(0)).count() == len(rows)


def test_upkeep_keeps_late_messages_and_the_last_of_each_stream(spark, folder, tmp_path):
    path = str(tmp_path / "kept")
    stored = spark.read.parquet(f"{folder}/stored_messages.parquet")
    expected = [("desk_book", "door", 1, MARCH, "old"), ("desk_book", "till", 5, MARCH + 9 * DAY, "old"),
                ("desk_book", "till", 7, MARCH + 4 * DAY, "old"), ("other", "till", 3, MARCH, "old")]
    first = store.maintain_store(spark, stored, path, "2024-03-08T00:00:00Z")
    assert rows_of(first) == expected
    assert rows_of(store.maintain_store(spark, first, path, "2024-03-08T00:00:00Z")) == expected
    assert store.current_version(spark, path) == 2


def test_rejected_lines_are_parsed_again(spark, folder, tmp_path, monkeypatch):
    path, waiting = str(tmp_path / "all"), str(tmp_path / "waiting")
    lines = spark.read.parquet(f"{folder}/log_lines.parquet").union(spark.createDataFrame(
        [("till.log", 7, "later sold figs"), ("till.log", 8, "soon sold rice"), ("door.log", 1, "then sold out")], "a string, b long, c string"))
    door = RULE | {"alias": "door", "path_filter": "door.log"}
    found = run_read_logs(spark, lines, rules_frame(spark, [RULE, door]), path)
    store.quarantine(spark.read.parquet(found["rejects"]), waiting)
    stored = lambda: sorted((r.session_alias, r.sequence, r.line_pos, r.body) for r in spark.read.schema(MESSAGE_SCHEMA).parquet(found["messages"]).collect())
    left = lambda: sorted((r.session_alias, r.line_pos, r.line, r.error_kind) for r in store.quarantined(spark, waiting).collect())
    before, rejected = stored(), left()
    assert [r[:2] for r in rejected] == [("door", 1), ("till", 5), ("till", 7), ("till", 8)]
    retry = lambda *rules: store.retry_rejects(spark, found["messages"], waiting, rules_frame(spark, list(rules))).collect()
    assert retry(RULE, door) == [] and (stored(), left()) == (before, rejected)

    # lines of this alias no longer need a time, and the other one has no valid rule
    corrected = {k: v for k, v in RULE.items() if not k.startswith("timestamp")}
    with monkeypatch.context() as patched:
        patched.setattr(store, "quarantine", lambda *_: 1 / 0)  # stopped after the messages were stored
        with pytest.raises(ZeroDivisionError):
            retry(corrected, door | {"regexp": "("})
    after = stored()
    assert [r for r in after if r not in before] == [("till", 6, 5, "nuts"), ("till", 7, 7, "figs"), ("till", 8, 8, "rice")]
    assert retry(corrected, door | {"regexp": "("}) == []
    assert stored() == after and left() == rejected[:1]
