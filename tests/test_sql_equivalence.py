"""Queries against the SQL kept beside them, run by DuckDB on the same tables."""

import glob
import os

import duckdb
import pytest

from tidelog.plans import files, lines, stored

CASES = [
    (lines.flagship_alias_messages_job, lines.FLAGSHIP_ALIAS_MESSAGES_SQL),
    (stored.last_positions_job, stored.LAST_POSITIONS_SQL),
    (stored.resume_positions_job, stored.RESUME_POSITIONS_SQL),
    (stored.batch_messages_job, stored.BATCH_MESSAGES_SQL),
    (stored.audit_sequence_gaps_job, stored.AUDIT_SEQUENCE_GAPS_SQL),
    (stored.dedupe_stored_messages_job, stored.DEDUPE_STORED_MESSAGES_SQL),
    (stored.fix_timestamps_job, stored.FIX_TIMESTAMPS_SQL),
    (stored.skip_before_job, stored.SKIP_BEFORE_SQL),
    (lines.route_files_job, lines.ROUTE_FILES_SQL),
    (lines.classify_direction_job, lines.CLASSIFY_DIRECTION_SQL),
    (lines.extract_timestamp_job, lines.EXTRACT_TIMESTAMP_SQL),
    (lines.check_aliases_job, lines.CHECK_ALIASES_SQL),
    (files.order_files_job, files.ORDER_FILES_SQL),
    (files.file_fingerprints_job, files.FILE_FINGERPRINTS_SQL),
    (files.detect_truncation_job, files.DETECT_TRUNCATION_SQL),
    (files.accept_newer_job, files.ACCEPT_NEWER_SQL),
    (files.read_appended_job, files.READ_APPENDED_SQL),
    (files.hold_open_tail_job, files.HOLD_OPEN_TAIL_SQL),
]


def plain(value):
    if hasattr(value, "asDict"):
        return {k: plain(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [plain(v) for v in value]
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def rows(records, columns):
    return sorted((repr([plain(r[c]) for c in columns]) for r in records))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, scale, query, sql):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        con.sql(f"create view {os.path.basename(path)[:-8]} as select * from '{path}'")
    got = query(spark, folder)
    columns = got.columns
    expected = con.sql(sql)
    exp_rows = [dict(zip(expected.columns, r)) for r in expected.fetchall()]
    assert rows(got.collect(), columns) == rows(exp_rows, columns)
