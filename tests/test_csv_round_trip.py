"""Joined CSV bodies read back with a CSV parser equal the per-match records."""

import csv
import io

from pyspark.sql import functions as F

from tidelog.functions import extract
from tidelog.operators.rules import rule_by_alias


def test_joined_body_parses_back_to_records(spark, medium):
    rules = spark.read.parquet(f"{medium}/alias_rules.parquet")
    for alias in ("metrics_csv", "metrics_tsv"):
        rule = rule_by_alias(rules, alias)
        headers = sorted(rule.headers, key=lambda h: h[0])
        lines = spark.read.parquet(f"{medium}/log_lines.parquet").where(F.col("line").isNotNull())
        rows = lines.select(
            "file_name", "line_pos",
            extract.join_groups("line", rule.regexp, headers, rule.delimiter).alias("body"),
            extract.render_matches("line", rule.regexp, headers).alias("records"),
        ).where(F.col("body").isNotNull()).collect()
        assert rows
        for r in rows:
            parsed = list(csv.reader(io.StringIO(r.body), delimiter=rule.delimiter, quotechar='"', doublequote=True))
            assert parsed[0] == [name for name, _ in headers]
            assert parsed[1:] == [[rec[name] for name, _ in headers] for rec in r.records]


def test_quotes_and_delimiters_inside_fields(spark):
    # made-up line whose captured text holds quotes, commas and tabs
    line = 'k"1, 5; a\tb,c, 7'
    df = spark.createDataFrame([(line,)], "line string")
    headers = [("x", "${1}"), ("y", "${2}")]
    body = df.select(extract.join_groups("line", r"(\S+),\s+(\d+)", headers, "\t").alias("b")).first().b
    parsed = list(csv.reader(io.StringIO(body), delimiter="\t"))
    assert parsed == [["x", "y"], ['k"1', "5"], ["b,c", "7"]]
