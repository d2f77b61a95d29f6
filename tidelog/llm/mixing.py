"""Mixing sources to target weights by Pareto order sampling.

Each source is to give a set number of words.  Every document is first taken as
many whole times as its source's target holds the source; a sample without
replacement fills the rest.  For the sample each document has an inclusion
chance of its own, and documents are ranked by the odds of a random number
divided by the odds of that chance: taking them in this order up to a fixed
size gives each about its chance.  Here the size is counted in words, so a
source misses its target by half a document at most.

Random numbers are hashes, so reruns agree.  The cut in a source is found on
a histogram of its ranks; only the one bin that holds the cut is sorted, so a
source with a third of all rows is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import tables
from tidelog.llm.storage import saved
from tidelog.operators.sizing import broadcast_if_small

#: Weights of sources in the order of their names, repeated.
SOURCE_WEIGHTS = (5, 2, 1)
#: Bins per unit of a rank's logarithm.
FINENESS = 1024

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, total: float, most: float = 2.0) -> DataFrame:
    """How many words each source is to give.

    Takes ``source, source_size, weight``, a row per source.  Sources share
    ``total`` words by weight, none above ``most`` times its size; what is cut
    off is shared among the rest.  In the order of size by weight, the sources
    at their limit come first; ``level`` is what a weight of 1 gets after them.
    """
    limits = sizes.withColumn("limit", most * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
    levels = limits.selectExpr("*", f"""({total}D - coalesce(sum(limit) over (order by full_at, source rows between unbounded preceding and 1 preceding), 0))
                                        / sum(weight) over (order by full_at, source rows between current row and unbounded following) as level""")
    level = levels.where("level <= full_at").agg(F.max("level").alias("level"))
    return limits.join(F.broadcast(level)).withColumn(
        "target", F.when(F.col("level").isNull(), F.col("limit")).otherwise(F.least("limit", F.col("level") * F.col("weight")))
    ).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id, text, source`` and the columns to ``keep``, and gives a row
    for each input row: the kept columns, ``size`` (words), ``source_size,
    target`` (words of its source, and wanted from it), ``copies`` and ``taken``
    (words taken, repeats counted).  Together the sources are to give ``share``
    times all words.

    Within a source, longer documents are a little less likely to be in the
    sample, as each takes the place of many others.  A null source is a source,
    last in order.  Texts that are null or blank have no words and are never
    taken.  Repeated rows are documents of their own.  An empty table gives an
    empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    measured = docs.select(F.struct(*keep).alias("kept"), "source", size.alias("size"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("hash"))
    measured = measured.withColumn("weight", 1 / F.log(F.col("size") + 3))
    words = saved(measured.drop("kept"), "words")
    sources = words.groupBy("source").agg(F.sum("size").alias("source_size"), (F.sum(F.col("weight") * F.col("size"))).alias("weighted"))
    weights = ", ".join(map(str, SOURCE_WEIGHTS))
    number = f"element_at(array({weights}), cast((row_number() over (order by source nulls last) - 1) % {len(SOURCE_WEIGHTS)} as int) + 1)"
    sources = saved(sources.withColumn("weight", F.expr(number)), "sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = source_targets(sources.select("source", "source_size", "weight"), total, most)
    targets = targets.join(sources.select("source", "weighted").withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    ratio = F.col("target") / F.greatest("source_size", F.lit(1))
    targets = saved(targets.withColumn("whole", F.floor(ratio + 1e-9)).withColumn("rest", F.greatest(F.lit(0.0), ratio - F.col("whole"))), "targets")

    # at least 1e-9, as sources without words weigh nothing
    even = F.col("source_size") / F.greatest("weighted", F.lit(1e-9))
    chance = F.least(F.lit(0.999), F.greatest(F.lit(1e-9), F.col("rest") * F.col("weight") * even))
    random = (F.pmod("hash", F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rank = F.log(random / (1 - random)) - F.log(chance / (1 - chance))
    small = broadcast_if_small(targets.withColumnRenamed("source", "name"))

    def ranked(rows: DataFrame) -> DataFrame:
        return (rows.join(small, F.col("source").eqNullSafe(F.col("name"))).drop("name")
                .withColumn("wanted", F.col("rest") * F.col("source_size")).withColumn("rank", rank).withColumn("bin", F.floor(F.col("rank") * FINENESS)))

    bins = ranked(words.where("size > 0")).groupBy("source", "wanted", "bin").agg(F.sum("size").alias("words"))
    cuts = (bins.withColumn("before", F.expr("sum(words) over (partition by source order by bin) - words"))
            .where("before <= wanted").groupBy("source").agg(F.max(F.struct("bin", "before")).alias("cut")))
    cuts = broadcast_if_small(saved(cuts.select(F.col("source").alias("name"), "cut.*").withColumnRenamed("bin", "cut"), "cuts"))
    # kept columns may be long, so they are read from the documents again instead of being stored
    placed = ranked(measured).join(cuts, F.col("source").eqNullSafe(F.col("name")), "left")
    outside = placed.where("size = 0 or bin != cut").withColumn("extra", (F.col("bin") < F.col("cut")).cast("int"))
    before = F.col("before") + F.expr("sum(size) over (partition by source order by rank, hash rows unbounded preceding) - size")
    inside = placed.where("size > 0 and bin = cut").withColumn("extra", (before + F.col("size") / 2 <= F.col("wanted")).cast("int"))
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + F.col("extra")).cast("int").alias("copies")
    columns = ["kept.*", "size", "source_size", "target", copies]
    return outside.select(*columns).union(inside.select(*columns)).withColumn("taken", F.col("size") * F.col("copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix half as large again as all documents."""
    return mix_sources(tables.documents(spark, folder, "doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
