"""The batch job against a brute-force Python reading of the same rules.

The Python version walks every line with ``re`` (patterns translated to
Java's meaning of ``.``, ``\\w``, ``\\s`` and named groups), parses times by
hand and numbers each stream by sorting.  It is slow and simple on purpose.
"""

import pytest
from pyspark.sql import functions as F

from brute import NOW_NS, java_to_python, parse
from tidelog.operators.rules import load_rules
from tidelog.plans.batch import read_logs_job, rejects_of

def brute_force(spark, folder):
    rules = load_rules(spark.read.parquet(f"{folder}/alias_rules.parquet"))
    lines = {}
    for r in spark.read.parquet(f"{folder}/log_lines.parquet").collect():
        lines[(r.file_name, r.line_pos)] = r.line
    messages, rejects = [], set()
    for rule in rules:
        name_re = java_to_python(rule.path_filter)
        for (name, pos), line in lines.items():
            if not name_re.fullmatch(name):
                continue
            got = parse(rule, line)
            if got is None:
                continue
            direction, bodies, raw, ts, err = got
            if err:
                rejects.add((name, pos, rule.alias, err))
                continue
            for i, body in enumerate(bodies):
                messages.append([rule.alias, name, pos, i, direction, body, raw, ts if ts is not None else NOW_NS])
    out = []
    for alias in {m[0] for m in messages}:
        mine = sorted((m for m in messages if m[0] == alias), key=lambda m: (m[1].lower(), m[1], m[2], m[3]))
        for seq, m in enumerate(mine, start=1):
            out.append((m[0], m[1], m[2], m[3], m[4], m[5], m[6], m[7], seq))
    return sorted(out), rejects


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_read_logs_matches_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    expected, expected_rejects = brute_force(spark, folder)
    got = sorted(
        (r.session_alias, r.file_name, r.line_pos, r.body_index, r.direction, r.body, r.log_timestamp, r.ts_ns, r.sequence)
        for r in read_logs_job(spark, folder).collect()
    )
    assert len(got) == len(expected)
    assert got == expected
    rejects = {(r.file_name, r.line_pos, r.session_alias, r.error_kind) for r in rejects_of(spark, folder).collect()}
    assert rejects == expected_rejects


def test_read_logs_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    expected, _ = brute_force(spark, folder)
    df = read_logs_job(spark, folder)
    got = sorted(
        (r.session_alias, r.file_name, r.line_pos, r.body_index, r.direction, r.body, r.log_timestamp, r.ts_ns, r.sequence)
        for r in df.collect()
    )
    assert got == expected
    assert df.groupBy("book", "session_alias").agg(
        (F.max("sequence") - F.count("*")).alias("gap")
    ).where("gap != 0").count() == 0
