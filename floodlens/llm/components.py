"""Connected components by randomised contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodlens.session import checkpoint_dir


def renamed(node: Column, step: int) -> Column:
    """A one-to-one scramble of 64-bit ids, another for each step."""
    node = node.bitwiseXOR(F.xxhash64(F.lit(step)))
    node = node.bitwiseXOR(F.shiftleft(node, 13))
    node = node.bitwiseXOR(F.shiftrightunsigned(node, 7))
    return node.bitwiseXOR(F.shiftleft(node, 17))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph given as long columns (a, b).

    Each step gives the nodes new random names and merges every node into the
    smallest name among itself and its neighbours, which removes a constant share
    of the nodes for any shape of graph, chains and stars included. Returns
    (node, component), one row per node of an edge between two different nodes;
    `component` is equal exactly within a component. No edges give no rows.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").distinct().checkpoint()
    merges = []
    while not edges.isEmpty():
        step = len(merges)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = both.groupBy(F.col("a").alias("node")).agg(F.min(renamed(F.col("b"), step)).alias("least"))
        merged = merged.select("node", F.least("least", renamed(F.col("node"), step)).alias("into")).checkpoint()
        merges.append(merged)
        for end in "ab":
            edges = edges.join(merged.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("into", f"{end}_")
        edges = edges.select(F.least("a_", "b_").alias("a"), F.greatest("a_", "b_").alias("b"))
        edges = edges.where("a <> b").distinct().checkpoint()
    if not merges:
        return edges.select(F.col("a").alias("node"), F.struct(F.lit(0).alias("step"), F.col("a").alias("name")).alias("component"))

    def follow(labels: DataFrame, level: tuple[int, DataFrame]) -> DataFrame:
        step, merged = level
        # Names of a step are only met again in the next one.
        met = F.when(F.col("step") == step - 1, F.col("name"))
        return labels.join(merged, met == F.col("node"), "left").select(
            "start", F.when(F.col("into").isNull(), F.col("step")).otherwise(step).alias("step"),
            F.coalesce("into", "name").alias("name"))

    first = merges[0].select(F.col("node").alias("start"), F.lit(0).alias("step"), F.col("into").alias("name"))
    labels = reduce(follow, enumerate(merges[1:], 1), first)
    return labels.select(F.col("start").alias("node"), F.struct("step", "name").alias("component"))
