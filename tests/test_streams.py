"""Streaming jobs over shipped lines against batch and brute-force readings."""

import pytest
from pyspark.sql import functions as F

from brute import parse
from tidelog.functions.timestamps import nanos_of
from tidelog.operators.rules import load_rules
from tidelog.operators.sequence import fix_timestamps
from tidelog.plans import streams


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def expected_messages(spark, folder):
    rules = {r.alias: r for r in load_rules(spark.read.parquet(f"{folder}/alias_rules.parquet"))}
    shipped = spark.read.parquet(f"{folder}/shipped_lines.parquet")
    first = {}
    for r in shipped.select("shipped_id", "session_alias", "line", nanos_of("received_at").alias("rns")).collect():
        if r.shipped_id not in first or r.rns < first[r.shipped_id][2]:
            first[r.shipped_id] = (r.session_alias, r.line, r.rns)
    per_alias = {}
    for sid in sorted(first):
        alias, line, rns = first[sid]
        if alias not in rules:
            continue
        got = parse(rules[alias], line)
        if got is None or got[4] is not None:
            continue
        direction, bodies, raw, ts, _ = got
        for i, body in enumerate(bodies):
            per_alias.setdefault(alias, []).append((sid, i, direction, body, raw, ts if ts is not None else rns))
    out = []
    for alias, rows in per_alias.items():
        for seq, (sid, i, direction, body, raw, ts) in enumerate(rows, start=1):
            out.append((alias, sid, i, direction, body, raw, ts, seq))
    return sorted(out)


def test_shipped_stream_matches_brute_force(spark, folder):
    got = sorted(
        (r.session_alias, r.line_pos, r.body_index, r.direction, r.body, r.log_timestamp, r.ts_ns, r.sequence)
        for r in streams.read_shipped_stream_job(spark, folder).collect()
    )
    assert got == expected_messages(spark, folder)


def test_stream_time_fixing_equals_batch(spark, folder):
    fixed = streams.fix_timestamps_stream_job(spark, folder, step_ns=1)
    messages = streams.read_shipped_stream_job(spark, folder)
    batch = fix_timestamps(
        messages.select("book", "session_alias", "sequence", "ts_ns").withColumn("_place", F.col("sequence") - 1),
        ["book", "session_alias"], "_place", step_ns=1,
    ).select("book", "session_alias", "sequence", "ts_ns", "regressed", "fixed_ts_ns")
    assert sorted(fixed.collect()) == sorted(batch.collect())


def test_stream_batches_cover_each_sequence_once(spark, folder):
    batches = streams.batch_stream_job(spark, folder, max_size=50).collect()
    messages = streams.read_shipped_stream_job(spark, folder)
    counts = {r.session_alias: (r.n, r.hi) for r in messages.groupBy("session_alias").agg(
        F.count("*").alias("n"), F.max("sequence").alias("hi")).collect()}
    covered = {}
    for b in batches:
        assert 1 <= b.size <= 50
        assert b.last_sequence - b.first_sequence + 1 == b.size
        covered.setdefault(b.session_group, []).extend(range(b.first_sequence, b.last_sequence + 1))
    for alias, (n, hi) in counts.items():
        assert sorted(covered[alias]) == list(range(1, hi + 1)) and hi == n


def test_sequence_stream_starts_after_resume_position(spark, folder):
    plain = streams.read_shipped_stream_job(spark, folder)
    resumed = streams.sequence_stream_job(spark, folder)
    live = {r.session_alias: r.last_sequence for r in spark.read.parquet(f"{folder}/live_positions.parquet")
            .where("book = 'desk_book'").collect()}
    joined = plain.alias("p").join(resumed.alias("r"), ["session_alias", "line_pos", "body_index"])
    for r in joined.select("session_alias", "p.sequence", F.col("r.sequence").alias("rs")).collect():
        if r.session_alias in live:
            assert r.rs == r.sequence + live[r.session_alias]


def test_replayed_micro_batch_overwrites_and_never_renumbers(spark, folder):
    import tempfile

    from tidelog.streaming.shipped import ShippedStreamJob, messages_table

    shipped = spark.read.parquet(f"{folder}/shipped_lines.parquet")
    cut = shipped.agg(F.percentile_approx("shipped_id", 0.5)).first()[0]
    first, second = shipped.where(F.col("shipped_id") <= cut), shipped.where(F.col("shipped_id") > cut)
    job = ShippedStreamJob(spark.read.parquet(f"{folder}/alias_rules.parquet"), tempfile.mkdtemp(prefix="tidelog-replay-"))
    job.process(first, 0)
    once = sorted(messages_table(spark, job).collect())
    job.process(first, 0)  # the same epoch again, as after a failure
    assert sorted(messages_table(spark, job).collect()) == once
    job.process(second, 1)
    job.process(first, 2)  # lines already taken in epoch 0 are not taken again
    final = messages_table(spark, job)
    assert final.count() == final.select("session_alias", "line_pos", "body_index").distinct().count()
    per_stream = final.groupBy("session_alias").agg(F.count("*").alias("n"), F.max("sequence").alias("hi"))
    assert per_stream.where("n != hi").count() == 0


def test_a_stream_first_seen_in_a_later_batch_keeps_its_start(spark, small, tmp_path):
    from tidelog.sources import tables
    from tidelog.streaming.shipped import ShippedStreamJob

    rules = tables.alias_rules(spark, small)
    shipped = tables.shipped_lines(spark, small)
    known = shipped.join(rules.selectExpr("alias as session_alias"), "session_alias")
    first, second = (r[0] for r in known.groupBy("session_alias").count().orderBy("count", ascending=False).take(2))
    start = spark.createDataFrame([(first, 200), (second, 50)], "session_alias string, start long")
    job = ShippedStreamJob(rules_df=rules, out_dir=str(tmp_path / "out"), book="b", start=start)
    for epoch, alias in enumerate((first, second, first)):
        job.process(shipped.where(shipped.session_alias == alias), epoch)
    low = {r[0]: r[1] for r in spark.read.parquet(job.path("messages")).groupBy("session_alias").agg({"sequence": "min"}).collect()}
    assert low == {first: 201, second: 51}


def two_busy_streams(spark, folder):
    """The rules, the shipped lines and the two aliases with most lines."""
    from tidelog.sources import tables

    rules, shipped = tables.alias_rules(spark, folder), tables.shipped_lines(spark, folder)
    known = shipped.join(rules.selectExpr("alias as session_alias"), "session_alias")
    return rules, shipped, [r[0] for r in known.groupBy("session_alias").count().orderBy("count", ascending=False).take(2)]


def test_a_quiet_streams_batch_is_published_on_time(spark, small, tmp_path, monkeypatch):
    from types import SimpleNamespace

    from tidelog.streaming import shipped as module

    rules, shipped, (first, second) = two_busy_streams(spark, small)
    job = module.ShippedStreamJob(rules, str(tmp_path / "out"), max_size=1_000_000, max_delay_s=5)
    for epoch, (clock, alias) in enumerate([(100, first), (103, second), (105, "none"), (109, "none"), (120, "none")]):
        monkeypatch.setattr(module, "time", SimpleNamespace(time=lambda now=clock: now))
        job.process(shipped.where(shipped.session_alias == alias), epoch)
    job.flush(spark)
    batches = spark.read.parquet(job.path("batches")).select("epoch", "session_group").collect()
    assert sorted(map(tuple, batches)) == [(2, first), (3, second)]


def test_waiting_batches_are_published_when_no_line_arrives(spark, small, tmp_path):
    import time

    from tidelog.streaming.shipped import ShippedStreamJob, run_shipped_stream, shipped_stream

    rules, shipped, _ = two_busy_streams(spark, small)
    job = ShippedStreamJob(rules, str(tmp_path / "out"), max_size=1_000_000, max_delay_s=1)
    stream = shipped_stream(spark, streams.shipped_source(small), shipped.schema)
    query = run_shipped_stream(job, stream, str(tmp_path / "checkpoint"), available_now=False)
    deadline, published = time.time() + 90, 0
    while not published and time.time() < deadline and query.isActive:
        time.sleep(1)
        if (tmp_path / "out" / "positions" / "epoch=2" / "_SUCCESS").exists():
            published = spark.read.parquet(job.path("batches")).agg(F.sum("size")).first()[0] or 0
    query.stop()
    assert published == spark.read.parquet(job.path("messages")).count() > 0
