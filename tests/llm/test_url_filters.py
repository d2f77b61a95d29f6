"""URL parts and rules against plain string handling; the classifier on unseen hosts."""

import re

from pyspark.sql import functions as F

from tidelog.llm import url_filters as urls

SCHEMA = "url string, page_id long, host string, rule int"


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = re.split("[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    host, path = re.sub("[A-Z]", lambda m: m[0].lower(), host), slash + path
    fits = [r for r in urls.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_parts_rules_and_unseen_hosts(spark):
    addresses = [None, "", "no scheme.org/x", "http://", "http://org/", "HTTP://Www.Example.ORG/es/1?x=/#y", "http://example.org/en/19", "http://example.org",
                 "http://notexample.org/es/", "https://a.com/fr/", "https://a.com/de/1", "https://a.comx/de/1", "x://y://z/a\nb?c", "http://Ä.com/é?ü",
                 "http://h.net?x/y", "http://h.net#/de/", "http://h.net/" + "long/" * 9000]
    wanted = {"http://www.poker-lotto.net/en/1": "block", "http://best-roulette.net/en/7": "block", "https://m.porno-films.net/en/22": "block",
              "http://ththing.example.net/en/4": "allow", "http://www.oldlibrary.net/en/9": "allow", "http://tionsh.example.net/en/83.html": "allow"}
    addresses += list(wanted)
    df = spark.createDataFrame([(u, i, "h", 1) for i, u in enumerate(addresses)] + [("http://a.org/", None, "h", 1)], SCHEMA)
    got = {r.page_id: r for r in urls.judge_urls(df, urls.labelled_urls(spark)).collect()}
    assert len(got) == len(addresses) + 1
    for i, url in enumerate(addresses):
        host, path, rule, verdict = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (verdict or wanted.get(url) or got[i].verdict) and got[i].verdict in ("allow", "block")
        assert verdict or got[i].verdict == ("block" if got[i].score >= 0.5 else "allow")
    assert urls.judge_urls(df.limit(0), urls.labelled_urls(spark)).collect() == []


def test_words_left_out_of_training(spark):
    """A fifth of the labelled words is not learned from; most are judged right by the pieces they share with others."""
    labelled = urls.labelled_urls(spark).withColumn("left_out", F.crc32("word") % 5 == 0)
    weights, intercept = urls.train(labelled.where("not left_out"))
    judged = labelled.where("left_out and host != 'pages.invalid'").withColumn(
        "right", (urls.block_chance(F.col("host"), F.col("path"), weights, intercept) >= 0.5) == (F.col("label") == 1))
    shares = {r.label: r.share for r in judged.groupBy("label").agg(F.avg(F.col("right").cast("int")).alias("share")).collect()}
    assert shares[0] > 0.8 and shares[1] > 0.5, shares
