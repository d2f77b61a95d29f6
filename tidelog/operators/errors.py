"""Errors as data: damaged sources and the audit events of a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CORRUPTED_COLUMNS = ["file_name", "session_alias", "first_bad_line_pos", "first_error_kind", "bad_lines"]
EVENT_COLUMNS = ["event_id", "parent_id", "type", "name", "details"]
INVALID_UTF8 = "invalid_utf8"


def invalid_utf8_lines(lines: DataFrame) -> DataFrame:
    """Lines holding bytes that are not valid UTF-8 (read from text)."""
    return lines.where(~F.is_valid_utf8("line")).select(
        "file_name", "line_pos", F.lit(INVALID_UTF8).alias("error_kind")
    )


def damaged_files(bad_lines: DataFrame, keys: Sequence[str] = ("file_name",)) -> DataFrame:
    """Per key: first bad line, its kind, and how many lines are bad.

    ``min_by`` over a partial aggregation: a file with many bad lines is
    reduced per task before the shuffle.
    """
    return bad_lines.groupBy(*keys).agg(
        F.min("line_pos").alias("first_bad_line_pos"),
        F.min_by("error_kind", "line_pos").alias("first_error_kind"),
        F.count("*").alias("bad_lines"),
    )


def corrupted_sources(rejects: DataFrame, invalid_utf8: DataFrame | None = None) -> DataFrame:
    """One row per damaged (file, alias) with its first bad line.

    ``rejects`` carries ``file_name, line_pos, session_alias, error_kind``;
    ``invalid_utf8`` (``file_name, session_alias, line_pos, error_kind``) adds
    files read from text with bytes that are not UTF-8.
    """
    bad = rejects.select("file_name", "session_alias", "line_pos", "error_kind")
    if invalid_utf8 is not None:
        bad = bad.unionByName(invalid_utf8.select("file_name", "session_alias", "line_pos", "error_kind"))
    return damaged_files(bad, ["file_name", "session_alias"]).select(*CORRUPTED_COLUMNS)


def _event_id(*parts) -> F.Column:
    return F.sha2(F.concat_ws("\u001f", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]), 256)


def run_events(
    aliases: Sequence[str], rejects: DataFrame, verdicts: DataFrame, corrupted: DataFrame
) -> DataFrame:
    """Audit table: a root ``Run`` event and its ``Error``/``CorruptedSource`` children.

    Event ids are hashes of the event content, so a rerun over the same input
    gives the same ids, and no two rows share one.
    """
    spark = rejects.sparkSession
    names = sorted(aliases)
    root_id = _event_id(F.lit("Run"), *[F.lit(a) for a in names])
    root = spark.range(1).select(
        root_id.alias("event_id"),
        F.lit(None).cast("string").alias("parent_id"),
        F.lit("Run").alias("type"),
        F.lit("Read logs").alias("name"),
        F.array(*[F.lit(a) for a in names]).cast("array<string>").alias("details"),
    )
    line_errors = rejects.select(
        _event_id(F.lit("Error"), F.col("session_alias"), F.col("file_name"), F.col("line_pos"), F.col("error_kind")).alias("event_id"),
        F.lit("Error").alias("type"),
        F.concat(F.lit("Line rejected for alias "), F.col("session_alias")).alias("name"),
        F.array(F.col("error_kind"), F.col("file_name"), F.col("line_pos").cast("string"), F.col("error")).alias("details"),
    )
    rule_errors = verdicts.where(~F.col("valid")).select(
        _event_id(F.lit("Rule"), F.col("alias")).alias("event_id"),
        F.lit("Error").alias("type"),
        F.concat(F.lit("Invalid rule "), F.col("alias")).alias("name"),
        F.array(F.col("alias"), F.col("reason")).alias("details"),
    )
    damaged = corrupted.select(
        _event_id(F.lit("CorruptedSource"), F.col("file_name"), F.col("session_alias")).alias("event_id"),
        F.lit("CorruptedSource").alias("type"),
        F.concat(F.lit("Corrupted source "), F.col("file_name")).alias("name"),
        F.array(F.col("file_name"), F.col("session_alias"), F.col("first_bad_line_pos").cast("string")).alias("details"),
    )
    children = line_errors.unionByName(rule_errors).unionByName(damaged).withColumn("parent_id", root_id)
    return root.select(*EVENT_COLUMNS).unionByName(children.select(*EVENT_COLUMNS))


def invalid_bytes_report(lines: DataFrame) -> DataFrame:
    """Files holding bytes that are not valid UTF-8, each with its first bad line."""
    bad = invalid_utf8_lines(lines)
    return damaged_files(bad).select("file_name", "first_bad_line_pos", "bad_lines")


def invalid_bytes_events(report: DataFrame) -> DataFrame:
    """A ``CorruptedSource`` event per damaged file of a text scan."""
    return report.select(
        _event_id(F.lit("CorruptedSource"), F.col("file_name")).alias("event_id"),
        F.lit(None).cast("string").alias("parent_id"),
        F.lit("CorruptedSource").alias("type"),
        F.concat(F.lit("Invalid UTF-8 in "), F.col("file_name")).alias("name"),
        F.array(F.col("file_name"), F.lit(INVALID_UTF8), F.col("first_bad_line_pos").cast("string")).alias("details"),
    )
