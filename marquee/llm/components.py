"""Connected components of a link table, with every step distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.lake import ensure_checkpoint_dir


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of every node in ``links(a, b)``.

    Alternates two star operations: each node hands its larger neighbours, then its smaller
    ones, to the smallest node that it knows.  Links only ever move closer to the root, so
    the table does not grow, and it settles after about log(diameter) rounds.  Each round is
    written to the shared checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before, after = None, state(edges)
    while before != after:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = (both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = (large.join(smallest, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                 .select("e.*").filter("a <> b").distinct().checkpoint())
        before, after = after, state(edges)
    return edges.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root").union(
        edges.select("b", "b").distinct())
