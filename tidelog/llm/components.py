"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of one type).

    Each round points every node at its smallest neighbour (or itself), then
    replaces nodes by what they point at and drops links that became loops.
    A star is done after two rounds at most and a path loses at least every
    other node in each, so few rounds are needed.  Links and loops may repeat.
    All tables stay distributed.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    rounds = []
    while True:
        both = links.union(links.select("b", "a"))
        points = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                       .select("node", F.least("node", "low").alias("component")), "components")
        rounds.append(points)
        left = points.select(F.col("node").alias("a"), F.col("component").alias("x"))
        right = points.select(F.col("node").alias("b"), F.col("component").alias("y"))
        links = saved(links.join(left, "a").join(right, "b").where("x != y")
                      .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        if links.isEmpty():
            break
    result = rounds[0]
    for points in rounds[1:]:
        later = points.select(F.col("node").alias("component"), F.col("component").alias("next"))
        result = result.join(later, "component", "left").select(
            "node", F.coalesce("next", "component").alias("component"))
    return result
