"""Properties: extraction equals a plain regex walk; numbering has no gaps."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidelog.functions import extract
from tidelog.operators.sequence import assign_sequence

# patterns that mean the same in Java and in Python's re (ASCII classes)
PATTERNS = [
    (r"(\w+)=(\w+)", [0, 1, 2]),
    (r"([ab])(\d)?", [2, 1]),
    (r"x*", [0]),
    (r"(\d+)-(\d+)|(z)", [3, 1]),
    (r"(a|ab)(c|bcd)(d*)", [1, 2, 3]),
]
lines = st.lists(st.text(alphabet="ab=xz-12 cd\t", min_size=0, max_size=12), min_size=1, max_size=25)


def walk(pattern, groups, line):
    return [m.group(g) or "" for m in re.finditer(pattern, line, re.ASCII) for g in groups]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines)
def test_extract_groups_equals_regex_walk(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    cols = [extract.extract_groups("line", p, g).alias(f"c{k}") for k, (p, g) in enumerate(PATTERNS)]
    for row in df.select("i", "line", *cols).collect():
        for k, (p, g) in enumerate(PATTERNS):
            assert row[f"c{k}"] == walk(p, g, row.line), (p, row.line)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["s1", "s2"]), st.integers(1, 40), st.integers(0, 2)), min_size=1, max_size=60),
       st.integers(1, 6))
def test_numbering_is_gap_free_and_ordered(spark, rows, parts):
    rows = sorted(set(rows))
    df = spark.createDataFrame(rows, "k string, pos bigint, sub int").repartition(parts)
    out = assign_sequence(df, ["k"], [], [], ["pos", "sub"], "pos", chunk_positions=4).collect()
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in out if r.k == key), key=lambda r: r.sequence)
        assert [r.sequence for r in mine] == list(range(1, len(mine) + 1))
        assert [(r.pos, r.sub) for r in mine] == sorted((r.pos, r.sub) for r in mine)


HINTED = [r"(\w+)=(\w+)", r"(\S+),\s+(\d+)", r"a+b", r"(?<k>[a-z]+)=(\d*)", r"(x+?)(=|z)"]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines)
def test_run_start_hint_keeps_every_match(spark, texts):
    from tidelog.functions.regex import run_start_hint

    texts = texts + ["x" * 300 + "=1 b", "ab" * 40 + ",  7,,9", "aaab aab"]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    for pattern in HINTED:
        hinted = run_start_hint(pattern)
        for g in range(3 if pattern.count("(") >= 2 else 1):
            plain = F.regexp_extract_all("line", F.lit(pattern), g)
            fast = F.regexp_extract_all("line", F.lit(hinted), g)
            assert df.where(~F.equal_null(plain, fast)).count() == 0, (pattern, g)
