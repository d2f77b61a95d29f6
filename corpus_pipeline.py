"""From raw documents to packed training sequences, stage by stage.

Each stage takes a Spark session, the documents its predecessor kept, and the
folder with the label table.  All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import tables
from tidelog.llm.languages import UNKNOWN, identify_languages
from tidelog.llm.mixing import mix_sources
from tidelog.llm.near_duplicates import near_duplicates
from tidelog.llm.packing import packed_sequences
from tidelog.llm.storage import saved
from tidelog.llm.toxicity import labelled_sample, toxicity_scores
from tidelog.operators.sizing import broadcast_if_small
from tidelog.session import work_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.7.

    Repeated rows and rows that share an id are each judged by their own text; null and empty texts stay.
    """
    labels = tables.labels(spark, sf_dir)
    return toxicity_scores(docs, labelled_sample(docs, labels), keep=COLUMNS).where("score < 0.7").select(*COLUMNS)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language; a missing ``lang`` is filled in.

    Null, empty and blank texts and others without a letter go; repeated rows stay.
    """
    found = identify_languages(docs, docs, keep=COLUMNS).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by runs of five words and a similarity of 0.8.

    The smallest id stays; a document without one stays only where none has an id.  Of repeated rows one stays.
    Rows are told apart by a hash of id and text, so those that lack or share an id are judged like others.
    """
    docs = docs.select(*COLUMNS).withColumn("key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(docs.select(F.col("key").alias("doc_id"), "text"), words=5, similarity=0.8)
    groups = saved(groups.select(F.col("doc_id").alias("key"), "component_id").distinct().join(docs.select("key", "doc_id").distinct(), "key"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    stay = groups.groupBy("component_id").agg(first).select("first.key")
    docs = docs.join(broadcast_if_small(groups.select("key").join(stay, "key", "left_anti")), "key", "left_anti")
    # only texts of repeated rows are shuffled to drop their repeats
    repeated = broadcast_if_small(saved(docs.groupBy("key").count().where("count > 1").select("key"), "repeated-rows"))
    once = docs.join(repeated, "key", "left_anti")
    return once.union(docs.join(repeated, "key", "left_semi").dropDuplicates(["doc_id", "text"])).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: never, once or twice.

    Null texts have no words and are not taken; repeated rows are drawn each on their own.
    """
    mixed = mix_sources(docs, keep=COLUMNS).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go among sequences of 2048.

    Null and empty texts give one piece that holds their end; repeated rows are packed each on their own.
    """
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("languages", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs = tables.documents(spark, sf_dir, *COLUMNS)
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
