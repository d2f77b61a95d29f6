"""Text collections stored as Parquet tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.sources.tables import read_table


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``documents``: one row per text, with its id, language and source."""
    return read_table(spark, folder, "documents").select(*columns)


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """``embeddings``: one vector per row, with its id."""
    return read_table(spark, folder, "embeddings").select("vec_id", "embedding")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """``labels``: 0 or 1 for the toxicity of some documents."""
    return read_table(spark, folder, "labels").select("doc_id", "toxic")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """``pages``: web pages with their address."""
    return read_table(spark, folder, "pages").select("page_id", "url")
