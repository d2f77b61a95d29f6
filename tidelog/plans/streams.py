"""Streaming jobs as (session, input folder) functions.

Each runs its stream to the end of the available input (``availableNow``)
with a checkpoint in a fresh folder under the session's checkpoint root, then
returns the table the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.plans.batch import resume_start
from tidelog.session import work_dir
from tidelog.sources import tables
from tidelog.streaming.shipped import ShippedStreamJob, messages_table, run_shipped_stream, shipped_stream


def shipped_source(folder: str) -> str:
    """Glob naming the shipped-lines table, usable as a streaming file source."""
    return tables.table_path(folder, tables.SHIPPED_LINES)[:-1] + "[t]"


def run_shipped(spark: SparkSession, folder: str, name: str, **settings) -> ShippedStreamJob:
    base = work_dir(spark, name)
    job = ShippedStreamJob(tables.alias_rules(spark, folder), f"{base}/out", **settings)
    schema = tables.shipped_lines(spark, folder).schema
    run_shipped_stream(job, shipped_stream(spark, shipped_source(folder), schema), f"{base}/checkpoint")
    return job


def read_shipped_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shipped lines parsed once each into numbered messages, as a stream."""
    return messages_table(spark, run_shipped(spark, folder, "read_shipped_stream"))


def sequence_stream_job(spark: SparkSession, folder: str, book: str = "desk_book") -> DataFrame:
    """Streamed messages numbered after each stream's resume position."""
    job = run_shipped(spark, folder, "sequence_stream", book=book, start=resume_start(spark, folder, book))
    return messages_table(spark, job)


def fix_timestamps_stream_job(spark: SparkSession, folder: str, step_ns: int = 0) -> DataFrame:
    """Streamed message times fixed so they never run backwards in a stream."""
    job = run_shipped(spark, folder, "fix_timestamps_stream", step_ns=step_ns)
    return spark.read.parquet(job.path("fixed")).select(
        "book", "session_alias", "sequence", "ts_ns", "regressed", "fixed_ts_ns"
    )


def batch_stream_job(spark: SparkSession, folder: str, max_size: int = 100, max_delay_s: float = 5.0) -> DataFrame:
    """Batches emitted from the stream when full or when they waited long enough."""
    job = run_shipped(spark, folder, "batch_stream", max_size=max_size, max_delay_s=max_delay_s)
    job.flush(spark)
    return spark.read.parquet(job.path("batches")).select(
        "book", "session_group", "first_sequence", "last_sequence", "size"
    )
