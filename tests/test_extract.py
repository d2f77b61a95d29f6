"""Extraction cases: joined CSV groups, templates and edge cases of matching."""

import pytest
from pyspark.sql import functions as F

from tidelog.functions import extract


def one(spark, line, column):
    return spark.createDataFrame([(line,)], "line string").select(column.alias("v")).first().v


@pytest.mark.parametrize(
    "line,regex,groups,expected",
    [
        ("abc", ".*", [0], ["abc", ""]),
        ("p=1 q=2", r"(\w)=(\d)", None, ["p=1", "p", "1", "q=2", "q", "2"]),
        ("a1 b", r"([ab])(\d)?", [2], ["1", ""]),
        ("x=1 y=2", r"(\w)=(\d)", [1, 1], ["x", "x", "y", "y"]),
        ("x=1 y=2", r"(\w)=(\d)", [2, 1], ["1", "x", "2", "y"]),
        ("", ".*", [0], [""]),
        ("no match", r"\d+", [0], []),
        ("ab", "b*", [0], ["", "b", ""]),
    ],
)
def test_extract_groups(spark, line, regex, groups, expected):
    col = extract.extract_all_groups("line", regex) if groups is None else extract.extract_groups("line", regex, groups)
    assert one(spark, line, col) == expected


def test_null_line_gives_null(spark):
    assert one(spark, None, extract.extract_groups("line", r"(\w)", [1])) is None


def test_context_sensitive_pattern_keeps_per_group_passes(spark):
    # a lookbehind and an anchor: groups must come from the search in the whole line
    col = extract.extract_groups("line", r"(?<=k)(\w)(\d)$", [1, 2])
    assert one(spark, "ka1 kb2", col) == ["b", "2"]


def test_unset_group_detection(spark):
    col = extract.unset_group_in_any_match("line", r"([ab])(\d)?", [2])
    assert one(spark, "a1 b", col) is True
    assert one(spark, "a1 b2", col) is False
    empty_set = extract.unset_group_in_any_match("line", r"(x)(\d*)", [2])
    assert one(spark, "x", empty_set) is False


# readings such as boiler@71C; made up for the tests
READING = r"([a-z]+)@(-?[0-9]+)C"
HEADERS = [("Degrees", "${2} C"), ("Device", "the ${1}"), ("Whole", "[${0}]")]


def test_joined_one_match_with_text(spark):
    body = one(spark, "09:15 boiler@71C ok", extract.join_groups("line", READING, HEADERS))
    assert body == '"Degrees","Device","Whole"\n"71 C","the boiler","[boiler@71C]"'


def test_joined_captured_placeholder_is_not_expanded(spark):
    line = "label: pay ${1} or ${name} today"
    body = one(spark, line, extract.join_groups("line", "pay (.+) today", [("Terms", "<${1}>")]))
    assert body == '"Terms"\n"<${1} or ${name}>"'


def test_joined_several_matches_constant_and_tab(spark):
    headers = [("Degrees", "${2}"), ("Device", "${1}"), ("Unit", "Celsius")]
    body = one(spark, "pump@38C fan@-4C", extract.join_groups("line", READING, headers))
    assert body == '"Degrees","Device","Unit"\n"38","pump","Celsius"\n"-4","fan","Celsius"'
    tab = one(spark, "pump@38C", extract.join_groups("line", READING, headers[1:], "\t"))
    assert tab == '"Device"\t"Unit"\n"pump"\t"Celsius"'


def test_joined_named_groups_quotes_and_sorting(spark):
    headers = [("room", "${room}"), ("door", "${door}")]
    body = one(spark, 'door <5"> of room <hall>', extract.join_groups("line", "door <(?<door>[^>]*)> of room <(?<room>[^>]*)>", headers))
    assert body == '"door","room"\n"5""","hall"'


def test_joined_no_match_is_null(spark):
    assert one(spark, "all devices off", extract.join_groups("line", READING, HEADERS)) is None


def test_template_escape_and_default(spark):
    rows = one(spark, "a1 b", extract.render_matches("line", r"([ab])(\d)?", [("h", "$${x} ${2:-none}/${1}")]))
    assert [r.h for r in rows] == ["${x} 1/a", "${x} none/b"]


def test_single_pass_matches_per_group_passes(spark, medium):
    lines = spark.read.parquet(f"{medium}/log_lines.parquet").where(F.col("line").isNotNull())
    regex = r"(?:recv|sent) order (id=\d+) (qty=\d+) note=\"(.*)\""
    zipped = F.arrays_zip(*[F.regexp_extract_all("line", F.lit(regex), g) for g in (1, 3)])
    slow = F.flatten(F.transform(zipped, lambda s: F.array(s.getField("0"), s.getField("1"))))
    fast = extract.extract_groups("line", regex, [1, 3])
    assert lines.where(~F.equal_null(fast, slow)).count() == 0
