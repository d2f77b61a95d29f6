"""Parse routed lines by their alias's rule: direction, bodies, time, errors.

``parse_lines`` is the one table function of the engine.  It is narrow (no
shuffle) and the same for batch and streaming input: direction, then bodies
(listed groups, all groups, or one joined CSV text), then the raw time found in
the whole line, its parse at the rule's zone and the skip bound.  Errors are
data: a line whose time regex does not match gets ``timestamp_not_found``, one
whose time text does not parse gets ``timestamp_unparsable``; both keep null
times and are never dropped by the bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions import extract, timestamps
from tidelog.operators.routing import by_alias, direction_of
from tidelog.operators.rules import Rule

TIMESTAMP_NOT_FOUND = "timestamp_not_found"
TIMESTAMP_UNPARSABLE = "timestamp_unparsable"
GROUP_UNSET = "group_unset"
UNKNOWN_ALIAS = "unknown_alias"

# stands in where no rule is left: it takes no line
NO_RULE = Rule(alias="", path_filter="(?!)", regexp="(?!)")


def bodies_of(line: Column | str, rule: Rule) -> Column:
    """Bodies a rule extracts from a line (``[]`` without a match)."""
    if rule.join_groups:
        joined = extract.join_groups(line, rule.regexp, list(rule.headers or ()), rule.delimiter)
        return F.when(joined.isNotNull(), F.array(joined)).otherwise(F.array().cast("array<string>"))
    return extract.extract_groups(line, rule.regexp, rule.body_groups())


def raw_ts_of(line: Column | str, rule: Rule) -> Column:
    if rule.timestamp_regexp is None:
        return F.lit(None).cast("string")
    return timestamps.find_timestamp(line, rule.timestamp_regexp)


def ts_ns_of(raw: Column | str, rule: Rule) -> Column:
    if not rule.has_format:
        return F.lit(None).cast("bigint")
    return timestamps.parse_nanos(raw, rule.timestamp_format, rule.timestamp_zone)


def error_of(raw: Column, ts_ns: Column, rule: Rule) -> Column:
    out = F.lit(None).cast("string")
    if rule.timestamp_regexp is not None:
        out = F.when(raw.isNull(), F.lit(TIMESTAMP_NOT_FOUND))
        if rule.has_format:
            out = out.when(ts_ns.isNull(), F.lit(TIMESTAMP_UNPARSABLE))
    elif rule.has_format:
        out = F.when(ts_ns.isNull(), F.lit(TIMESTAMP_UNPARSABLE))
    return out


def skip_bound_of(rule: Rule) -> Column:
    return F.lit(rule.skip_before_ns).cast("bigint")


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    Spark inlines projected expressions into the filters that follow them,
    so a filter on a parsed time would run the time regex and parser again,
    once per reference.  Expressions evaluated inside a one-element
    ``inline`` are computed once per row, and filters on its outputs stay
    above it.
    """
    fields = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(fields)))


def parse_lines(
    routed: DataFrame,
    rules: Sequence[Rule],
    *,
    strict_groups: bool = False,
    apply_skip: bool = True,
    line_col: str = "line",
) -> DataFrame:
    """Parse lines carrying ``session_alias`` by that alias's rule.

    Adds ``direction, bodies, raw_ts, ts, ts_ns, error``.  Lines without a
    direction or without any body are dropped (they are not this alias's
    lines).  With ``strict_groups`` a line where a listed group did not take
    part in some match gets ``error = 'group_unset'`` and null bodies.
    """
    rules = list(rules) or [NO_RULE]
    line = F.col(line_col)
    df = evaluate_once(routed, direction=by_alias(rules, lambda r: direction_of(line, r)))
    df = df.where(F.col("direction").isNotNull())
    extracted = {
        "bodies": by_alias(rules, lambda r: bodies_of(line, r)),
        "raw_ts": by_alias(rules, lambda r: raw_ts_of(line, r)),
    }
    if strict_groups:
        extracted["_unset"] = by_alias(
            rules,
            lambda r: F.lit(False)
            if r.join_groups
            else extract.unset_group_in_any_match(line, r.regexp, r.body_groups()),
        )
    # bodies first: a line without a body never has its time looked at
    df = evaluate_once(df, bodies=extracted.pop("bodies"))
    df = df.where(F.size("bodies") > 0)
    df = evaluate_once(df, **extracted)
    df = evaluate_once(df, ts_ns=by_alias(rules, lambda r: ts_ns_of(F.col("raw_ts"), r)))
    err = by_alias(rules, lambda r: error_of(F.col("raw_ts"), F.col("ts_ns"), r))
    if strict_groups:
        err = F.when(F.col("_unset"), F.lit(GROUP_UNSET)).otherwise(err)
        df = df.withColumn("error", err).withColumn(
            "bodies", F.when(F.col("_unset"), F.lit(None)).otherwise(F.col("bodies"))
        ).drop("_unset")
    else:
        df = df.withColumn("error", err)
    df = df.withColumn("ts", timestamps.ts_from_nanos("ts_ns"))
    if apply_skip:
        bound = by_alias(rules, skip_bound_of)
        df = df.where(
            F.col("error").isNotNull() | F.col("ts_ns").isNull() | bound.isNull() | (F.col("ts_ns") >= bound)
        )
    return df


def split_rejects(parsed: DataFrame, mode: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """(good lines, rejected lines); ``mode='fail'`` makes any reject stop the job.

    In fail mode the good side raises on evaluation as soon as a rejected
    line is met, so nothing is written.
    """
    if mode not in ("quarantine", "fail"):
        raise ValueError(f"unknown reject mode {mode!r}")
    bad = parsed.where(F.col("error").isNotNull())
    good = parsed.where(F.col("error").isNull())
    if mode == "fail":
        # the check sits in the filter itself, so it cannot be pruned away
        failed = F.raise_error(
            F.concat(F.lit("line rejected: "), F.col("error"), F.lit(" at "), F.col("line_pos").cast("string"))
        )
        good = parsed.where(F.when(F.col("error").isNull(), F.lit(True)).otherwise(failed.cast("boolean")))
    rejects = bad.withColumn("error_kind", F.col("error")).withColumn(
        "error",
        F.concat(
            F.lit("alias "), F.col("session_alias"), F.lit(": "), F.col("error_kind"),
            F.lit(" at line "), F.col("line_pos").cast("string"),
        ),
    )
    return good, rejects
