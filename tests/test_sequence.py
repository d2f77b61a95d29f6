"""Numbering and time fixing: chunked plans against brute force."""

import random

from pyspark.sql import functions as F

from tidelog.operators.sequence import assign_sequence, fix_timestamps, sequence_gaps


def make_rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        alias = rnd.choice(["a", "a", "a", "b"])
        name = rnd.choice(["A10.log", "a2.log", "B.log", "b.log"])
        rows.append((alias, name, rnd.randint(1, 60), rnd.randint(0, 2)))
    return sorted(set(rows))


def test_numbering_matches_brute_force_any_chunking(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "session_alias string, file_name string, line_pos bigint, body_index int")
    expected = {}
    for alias in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == alias), key=lambda r: (r[1].lower(), r[1], r[2], r[3]))
        for i, r in enumerate(mine, start=1):
            expected[r] = i + (10 if alias == "b" else 0)
    start = spark.createDataFrame([("b", 10)], "session_alias string, start bigint")
    for chunk in (3, 7, 1 << 18):
        for parts in (1, 5):
            out = assign_sequence(
                df.repartition(parts), ["session_alias"], ["file_name"],
                [F.lower(F.col("file_name")), F.col("file_name")], ["line_pos", "body_index"], "line_pos",
                start=start, chunk_positions=chunk,
            ).collect()
            got = {(r.session_alias, r.file_name, r.line_pos, r.body_index): r.sequence for r in out}
            assert got == expected


def test_fix_timestamps_example(spark):
    times = [10, 10, 5, 20, 19, 19, 30]
    df = spark.createDataFrame([("s", i, t) for i, t in enumerate(times)], "k string, place bigint, ts_ns bigint")
    for chunk in (2, 100):
        out = fix_timestamps(df, ["k"], "place", step_ns=1, chunk_positions=chunk).orderBy("place").collect()
        assert [r.fixed_ts_ns for r in out] == [10, 11, 12, 20, 21, 22, 30]
        assert [r.regressed for r in out] == [False, False, True, False, True, True, False]
        clamp = fix_timestamps(df, ["k"], "place", step_ns=0, chunk_positions=chunk).orderBy("place").collect()
        assert [r.fixed_ts_ns for r in clamp] == [10, 10, 10, 20, 20, 20, 30]


def test_gaps_within_and_across_chunks(spark):
    seqs = [1, 2, 3, 7, 8, 20, 21, 21, 40]
    df = spark.createDataFrame([("s", s) for s in seqs], "k string, sequence bigint")
    for chunk in (4, 1000):
        got = sorted((r.after_sequence, r.next_sequence, r.missing) for r in sequence_gaps(df, ["k"], chunk_positions=chunk).collect())
        assert got == [(3, 7, 3), (8, 20, 11), (21, 40, 18)]
