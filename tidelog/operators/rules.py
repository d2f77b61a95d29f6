"""Extraction rules: one per alias (stream name).

A rule table is configuration, a handful of rows, so it is read once on the
Spark driver and each rule becomes literal column expressions.  Literal
patterns are compiled once per task by Spark; a pattern passed as a joined
column would be recompiled per row.

Validation runs before any line is read.  Whether a pattern compiles is asked
of the JVM's own ``java.util.regex`` through ``try_reflect``, so the verdict is
exactly Java's; group references are checked against the group count and
names of each pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.functions.regex import group_info
from tidelog.functions.templates import Ref, parse_template, resolve_ref
from tidelog.functions.timestamps import UNSUPPORTED_LETTERS, letters_used

REGEX_FIELDS = ("path_filter", "regexp", "direction_first", "direction_second", "timestamp_regexp")

# rejection reasons, in the order they are tested
BAD_REGEX = "bad_regex"
UNKNOWN_GROUP = "unknown_group"
FORMAT_WITHOUT_REGEXP = "format_without_regexp"
JOINED_WITHOUT_HEADERS = "joined_without_headers"
BAD_DELIMITER = "bad_delimiter"
BAD_PATTERN = "bad_pattern"


@dataclass(frozen=True)
class Rule:
    """Settings of one alias."""

    alias: str
    path_filter: str
    regexp: str
    direction_first: str | None = None
    direction_second: str | None = None
    groups: tuple[int, ...] | None = None
    timestamp_regexp: str | None = None
    timestamp_format: str | None = None
    timestamp_zone: str | None = None
    skip_before_ns: int | None = None
    join_groups: bool = False
    join_delimiter: str | None = None
    headers: tuple[tuple[str, str], ...] | None = None

    @property
    def delimiter(self) -> str:
        return self.join_delimiter if self.join_delimiter is not None else ","

    @property
    def has_format(self) -> bool:
        return bool(self.timestamp_format)

    def body_groups(self) -> list[int]:
        """Groups emitted per match: the listed ones, else 0..n."""
        if self.groups:
            return list(self.groups)
        return list(range(group_info(self.regexp).count + 1))


RULE_SCHEMA = T.StructType(
    [
        T.StructField("alias", T.StringType(), False),
        T.StructField("path_filter", T.StringType()),
        T.StructField("regexp", T.StringType()),
        T.StructField("direction_first", T.StringType()),
        T.StructField("direction_second", T.StringType()),
        T.StructField("groups", T.ArrayType(T.IntegerType())),
        T.StructField("timestamp_regexp", T.StringType()),
        T.StructField("timestamp_format", T.StringType()),
        T.StructField("timestamp_zone", T.StringType()),
        T.StructField("skip_before", T.TimestampType()),
        T.StructField("join_groups", T.BooleanType()),
        T.StructField("join_delimiter", T.StringType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType([T.StructField("name", T.StringType()), T.StructField("template", T.StringType())])
            ),
        ),
    ]
)


def _compiles(col: str):
    """True when the column's pattern compiles as a Java regex (null passes)."""
    c = F.col(col)
    return c.isNull() | F.expr(f"try_reflect('java.util.regex.Pattern', 'compile', `{col}`)").isNotNull()


def _fetch(rules_df: DataFrame) -> list[dict]:
    """Rule rows on the driver, with a compile verdict per regex field."""
    cols = [F.col(c) for c in RULE_SCHEMA.fieldNames() if c != "skip_before"]
    cols.append((F.unix_micros(F.col("skip_before")) * 1000).alias("skip_before_ns"))
    cols += [_compiles(c).alias(f"_ok_{c}") for c in REGEX_FIELDS]
    return [r.asDict(recursive=True) for r in rules_df.select(*cols).orderBy("alias").collect()]


def _rule_of(row: dict) -> Rule:
    headers = row.get("headers")
    fmt = row.get("timestamp_format")
    return Rule(
        alias=row["alias"],
        path_filter=row["path_filter"],
        regexp=row["regexp"],
        direction_first=row.get("direction_first"),
        direction_second=row.get("direction_second"),
        groups=tuple(row["groups"]) if row.get("groups") is not None else None,
        timestamp_regexp=row.get("timestamp_regexp"),
        timestamp_format=fmt if fmt else None,
        timestamp_zone=row.get("timestamp_zone"),
        skip_before_ns=row.get("skip_before_ns"),
        join_groups=bool(row.get("join_groups")),
        join_delimiter=row.get("join_delimiter"),
        headers=tuple((h["name"], h["template"]) for h in headers) if headers is not None else None,
    )


def _reason(row: dict, rule: Rule) -> str | None:
    if not all(row[f"_ok_{c}"] for c in REGEX_FIELDS) or rule.path_filter is None or rule.regexp is None:
        return BAD_REGEX
    info = group_info(rule.regexp)
    if rule.join_groups:
        for _, template in rule.headers or ():
            for part in parse_template(template or ""):
                if isinstance(part, Ref) and resolve_ref(part.key, info.count, info.names) is None:
                    return UNKNOWN_GROUP
    elif rule.groups:
        if any(g < 0 or g > info.count for g in rule.groups):
            return UNKNOWN_GROUP
    if rule.timestamp_format and rule.timestamp_regexp is None:
        return FORMAT_WITHOUT_REGEXP
    if rule.join_groups and not rule.headers:
        return JOINED_WITHOUT_HEADERS
    if rule.join_groups and rule.join_delimiter is not None and len(rule.join_delimiter) != 1:
        return BAD_DELIMITER
    if rule.timestamp_format and letters_used(rule.timestamp_format) & UNSUPPORTED_LETTERS:
        return BAD_PATTERN
    return None


def check_rules(rules_df: DataFrame) -> DataFrame:
    """One row per rule: ``alias, valid, reason`` (first failing check)."""
    rows = _fetch(rules_df)
    out = [(r["alias"], _reason(r, _rule_of(r)) is None, _reason(r, _rule_of(r))) for r in rows]
    spark = rules_df.sparkSession
    return spark.createDataFrame(out, "alias string, valid boolean, reason string")


def rule_verdicts(rules_df: DataFrame) -> list[tuple[Rule, str | None]]:
    """Every rule with the reason it is unusable (None when valid), in one pass."""
    out = []
    for row in _fetch(rules_df):
        rule = _rule_of(row)
        out.append((rule, _reason(row, rule)))
    return out


def load_rules(rules_df: DataFrame, *, valid_only: bool = True) -> list[Rule]:
    """Rules as Python objects, the invalid ones left out unless asked for."""
    rules = []
    for row in _fetch(rules_df):
        rule = _rule_of(row)
        if valid_only and _reason(row, rule) is not None:
            continue
        rules.append(rule)
    return rules


def rule_by_alias(rules_df: DataFrame, alias: str) -> Rule:
    """The rule of one alias, valid or not (raises when absent)."""
    for rule in load_rules(rules_df, valid_only=False):
        if rule.alias == alias:
            return rule
    raise KeyError(f"no rule for alias {alias!r}")


def rules_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A rule table from Python dicts, for ad hoc rules and tests."""
    full = [{k: r.get(k) for k in RULE_SCHEMA.fieldNames()} for r in rows]
    for r in full:
        if r["join_groups"] is None:
            r["join_groups"] = False
    return spark.createDataFrame(full, RULE_SCHEMA)
