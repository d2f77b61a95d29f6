"""URL filters: explicit rules first, then a classifier of host and path.

The classifier is a logistic regression on hashed character n-grams, trained on
a small labelled table.  Its weights become a constant array in the query, so
scoring is one built-in expression per URL.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import tables
from tidelog.llm.storage import saved

BUCKETS = 4096
GRAM_SIZES = (3, 4, 5)

#: Words in hosts and paths of sites to leave out, for the labelled table.
UNWANTED = ("poker", "pokerroom", "roulette", "jackpot", "jackpots", "gambling", "gambler", "lottery", "lotto", "slotmachine", "blackjack",
            "viagra", "cialis", "pharma", "onlinepharma", "steroids", "porn", "porno", "pornstar", "xxx", "xxxvideo", "sexcam", "sexchat",
            "sexvideo", "escort", "escorts", "hookup", "popup", "popunder", "clickbait", "clicker", "backlink", "backlinks", "payday",
            "paydayloan", "quickloan", "replica", "replicas", "warez", "torrent", "torrents", "keygen", "keygens", "cracked", "phishing",
            "malware", "botnet", "giveaway", "prize", "prizes")
#: Words of ordinary sites.
ORDINARY = ("news", "weather", "library", "school", "garden", "gardening", "history", "science", "music", "recipes", "travel", "museum",
            "health", "sports", "gazette", "institute", "college", "archive", "archives", "review", "journal", "forum", "wiki", "docs", "maps",
            "city", "river", "northern", "southern", "stone", "bridge", "harbor", "winter", "station", "national", "international",
            "education", "information", "association", "foundation", "world", "letters", "street", "village", "kitchen", "theater",
            "university", "research", "community", "council", "government", "hospital", "engineering", "software", "photography",
            "architecture", "literature", "language", "teaching", "writing", "weekly", "daily", "observatory", "orchestra", "parliament")


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end to ``?``, ``#`` or the end; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest fitting rule as a struct ``rule, verdict``; null if none fits.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    fitting = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                      F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
               for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule string, verdict string>")


def gram_buckets(host: Column, path: Column) -> Column:
    """Buckets of the distinct character n-grams of host and path, with marks for where each starts and ends.

    Digits count as one sign, so page numbers teach nothing.
    """
    def buckets(text: Column, mark: str) -> list[Column]:
        text = F.concat(F.lit(mark), F.regexp_replace(text, "[0-9]+", "0"), F.lit(mark))
        # a look-ahead finds overlapping runs in one pass, however long the text is
        runs = [F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1)) for size in GRAM_SIZES]
        return [F.transform(run, lambda gram: F.pmod(F.hash(F.lit(mark), gram), F.lit(BUCKETS))) for run in runs]

    return F.array_distinct(F.concat(*buckets(host, "^"), *buckets(path, "$")))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small table of made-up addresses: ``word, host, path, label``, 1 for unwanted ones.

    Each word stands in a host alone, beside another of its kind, and in a path.
    """
    rows = []
    for label, words in ((1, UNWANTED), (0, ORDINARY)):
        for word, other in zip(words, words[7:] + words[:7]):
            rows += [(word, f"{word}.test", "/", label), (word, f"my-{word}-{other}.test", "/index", label),
                     (word, f"the{word}.invalid", "/about/us", label), (word, "pages.invalid", f"/{word}/start", label)]
    return spark.createDataFrame(rows, "word string, host string, path string, label int")


def train(labelled: DataFrame) -> tuple[list[float], float]:
    """A weight per bucket and the intercept, from ``host, path, label`` rows of a small table."""
    rows = labelled.select(
        F.col("label").cast("double"), gram_buckets(F.col("host"), F.col("path")).cast("array<string>").alias("buckets"))
    # bucket numbers are the vocabulary, so a bucket's position in the vector is its number
    vectors = CountVectorizerModel.from_vocabulary(
        [str(b) for b in range(BUCKETS)], inputCol="buckets", outputCol="features").setBinary(True)
    rows = vectors.transform(saved(rows.coalesce(1), "labelled-urls").coalesce(1))
    model = LogisticRegression(regParam=0.002, standardization=False, maxIter=60).fit(rows)
    return [float(w) for w in model.coefficients], float(model.intercept)


def block_chance(host: Column, path: Column, weights: list[float], intercept: float) -> Column:
    """The classifier's chance that an address is unwanted."""
    table = F.lit(weights)
    odds = F.aggregate(gram_buckets(host, path), F.lit(intercept), lambda total, bucket: total + F.element_at(table, bucket + 1))
    return 1 / (1 + F.exp(-odds))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """A verdict for each page's address.

    Takes ``page_id`` and ``url`` and gives a row for each input row: ``page_id,
    host, path, rule`` (the longest fitting rule, else null), ``verdict``
    (``allow`` or ``block``: the rule's, else the classifier's) and ``score``
    (the classifier's chance for ``block``).

    A null address, or one without ``://``, has an empty host and path; no rule
    fits it, and the classifier judges it like any other.  Repeated rows get equal
    verdicts.  An empty table gives an empty result.
    """
    weights, intercept = train(labelled)
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules)).withColumn(
        "score", block_chance(F.col("host"), F.col("path"), weights, intercept))
    verdict = F.coalesce("fit.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the address of every page."""
    return judge_urls(tables.pages(spark, folder), labelled_urls(spark))
