"""Intermediate tables in the shared folder that the session names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelog.session import work_dir


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once under ``spark.checkpoint.dir`` and read back.

    Later steps start from the files, so a lost executor costs only its running
    tasks.  The files stay, as results read them lazily.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
