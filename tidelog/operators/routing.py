"""Routing: which alias reads which file, and each line's direction.

All operators are narrow: a file name test and a regex ``find`` per line,
evaluated as literal patterns inside whole-stage code generation.  A file
matched by several rules feeds each of them (``explode`` of the matching
aliases), so one scan serves every alias.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.regex import literal_prefix, run_start_hint, whole_match
from tidelog.operators.rules import Rule

FIRST = "FIRST"
SECOND = "SECOND"


def name_matches(file_name: Column | str, path_filter: str) -> Column:
    """The whole base name matches the filter (Java ``matches()``)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return c.rlike(whole_match(path_filter))


def name_prefilter(file_col: str, rules: Sequence[Rule]) -> Column | None:
    """``startswith`` tests on the filters' literal prefixes, or None.

    A necessary condition for routing that Parquet can push down to skip row
    groups by their file-name statistics; the regex itself is still applied.
    """
    prefixes = [literal_prefix(r.path_filter) for r in rules]
    if not prefixes or any(p == "" for p in prefixes):
        return None
    out = None
    for p in sorted(set(prefixes)):
        cond = F.col(file_col).startswith(p)
        out = cond if out is None else (out | cond)
    return out


def by_alias(rules: Sequence[Rule], build: Callable[[Rule], Column], alias_col: str = "session_alias") -> Column:
    """``CASE session_alias WHEN a THEN build(rule_a) ...`` (no CASE for one rule)."""
    rules = list(rules)
    if len(rules) == 1:
        return build(rules[0])
    out = None
    for r in rules:
        cond = F.col(alias_col) == F.lit(r.alias)
        out = F.when(cond, build(r)) if out is None else out.when(cond, build(r))
    return out


def route_files(lines: DataFrame, rules: Sequence[Rule], file_col: str = "file_name") -> DataFrame:
    """Tag each line with every alias whose path filter takes its file.

    Lines of files no rule takes are dropped; a file taken by two rules gives
    each of its lines twice, once per alias.
    """
    rules = list(rules)
    if not rules:
        return lines.where(F.lit(False)).withColumn("session_alias", F.lit(None).cast("string"))
    pre = name_prefilter(file_col, rules)
    if pre is not None:
        lines = lines.where(pre)
    if len(rules) == 1:
        r = rules[0]
        return lines.where(name_matches(file_col, r.path_filter)).withColumn("session_alias", F.lit(r.alias))
    tags = [F.when(name_matches(file_col, r.path_filter), F.lit(r.alias)) for r in rules]
    return lines.withColumn("session_alias", F.explode(F.array_compact(F.array(*tags))))


def direction_of(line: Column | str, rule: Rule) -> Column:
    """FIRST when its regex is found, else SECOND when found, else null."""
    line = F.col(line) if isinstance(line, str) else line
    if rule.direction_first is None and rule.direction_second is None:
        return F.lit(FIRST)
    out = None
    for pattern, name in ((rule.direction_first, FIRST), (rule.direction_second, SECOND)):
        if pattern is None:
            continue
        cond = line.rlike(pattern)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def classify_direction(routed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``direction`` by the line's alias rule; drop lines matching neither."""
    d = by_alias(rules, lambda r: direction_of("line", r))
    return routed.withColumn("direction", d).where(F.col("direction").isNotNull())


def keep_matching(classified: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep lines holding at least one match of their alias's body regex."""
    return classified.where(by_alias(rules, lambda r: F.col("line").rlike(run_start_hint(r.regexp))))


def check_aliases(tagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``accepted`` and ``error_kind``: an alias without a rule is an error.

    Aliases are compared exactly as stored.  The rule set is configuration
    (a few names), so the test is an ``isin`` over literals, not a join.
    """
    aliases = [r.alias for r in rules]
    ok = F.coalesce(F.col("session_alias").isin(aliases), F.lit(False)) if aliases else F.lit(False)
    return tagged.withColumn("accepted", ok).withColumn(
        "error_kind", F.when(~F.col("accepted"), F.lit("unknown_alias"))
    )
