"""Reading the engine's input tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``.  Reads are lazy, so projections and
filters of later operators reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
LOG_FILES = "log_files"
READ_OFFSETS = "read_offsets"
ALIAS_RULES = "alias_rules"
STORED_MESSAGES = "stored_messages"
LIVE_POSITIONS = "live_positions"
SHIPPED_LINES = "shipped_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan over at least as many tasks as the cluster has cores.

    Parsing is CPU-bound regex work done before any shuffle, so it runs in as
    many tasks as the scan has splits; a table stored in few large row groups
    would leave most cores idle.  Rows are hashed on ``keys`` (a row's own
    identity, so one large file still spreads, and a retried task gets the same
    rows without the sort a round-robin split needs).  Wide inputs are returned
    as they are; the check is made when the plan is built, without reading data.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want, *keys) if df.rdd.getNumPartitions() < want else df


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, LOG_LINES).select("file_name", "line_pos", "line")
    return spread(lines, "file_name", "line_pos")


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_FILES)


def read_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, READ_OFFSETS)


def alias_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ALIAS_RULES)


def stored_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_MESSAGES)


def live_positions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LIVE_POSITIONS)


def shipped_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SHIPPED_LINES)
