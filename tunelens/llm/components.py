"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.llm.corpus import stored


def component_roots(links: DataFrame) -> DataFrame:
    """One ``root`` per connected component, for every ``node`` of ``links`` (``a``, ``b``).

    Each round contracts the graph: every node is merged into the neighbour
    with the smallest hash, or stays if its own is smaller, and only links
    between different merged nodes remain.  The hashes change with the round,
    so long chains shrink by a constant factor, and a dense group is gone
    after a round or two.  Links and roots are written to the shared folder.
    All joins are by shuffle: small files of many nodes would else be broadcast
    in every round, and the driver would hold them all.
    """
    edges = stored(links.select("a", "b").where("a != b").distinct(), "links")
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn(
        "root", F.col("node"))
    step = 0
    while not edges.isEmpty():
        def ranked(node: str, step: int = step):
            return F.struct(F.xxhash64(F.lit(step), node), F.col(node).alias("to"))

        # Both ends of a link report each other without joining anything.
        merged = edges.select(F.inline(F.array(
            F.struct(F.col("a").alias("node"), F.least(ranked("a"), ranked("b")).alias("best")),
            F.struct(F.col("b").alias("node"), F.least(ranked("a"), ranked("b")).alias("best")),
        ))).groupBy("node").agg(F.min("best")["to"].alias("into"))
        once = stored(merged, "merged")
        up = once.select(F.col("node").alias("_node"), F.col("into").alias("_up"))
        into = stored(once.join(up.hint("merge"), once["into"] == up["_node"]).select(
            "node", F.col("_up").alias("into")), "merged")
        a = into.select(F.col("node").alias("a"), F.col("into").alias("new_a"))
        b = into.select(F.col("node").alias("b"), F.col("into").alias("new_b"))
        edges = stored(edges.join(a.hint("merge"), "a").join(b.hint("merge"), "b").where("new_a != new_b").select(
            F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
        ).distinct(), "links")
        roots = stored(roots.join(into.withColumnRenamed("node", "_node").hint("merge"),
                                  F.col("root") == F.col("_node"), "left").select(
            roots["node"], F.coalesce("into", "root").alias("root")), "roots")
        step += 1
    return roots
