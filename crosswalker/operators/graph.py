"""Connected components of an edge list, by repeated random contraction.

In each round every node moves to the member of its neighbourhood (itself included) that a hash
salted with the round number puts first; edges are then redrawn between the chosen nodes, and edges
inside a merged group vanish. A fixed share of the remaining nodes disappears in each round
whatever the shape of the graph and the order of its ids, so a chain of a million nodes takes a few
rounds more than one of a thousand. The loop ends when no edge is left; the moves are then followed
from the last round back to the first.

Every round is written to the shared folder, so plans stay short and a lost executor repeats at
most part of one round. Both sides of every join are read through their own shuffle, which lets
adaptive execution split a node that holds a large share of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalker.sources.scratch import landed


def _moves(links: DataFrame, salt: int) -> DataFrame:
    """(node, target): where each node with an edge moves in this round."""
    best = links.groupBy("a").agg(F.min_by("b", F.xxhash64(F.lit(salt), "b")).alias("b"))
    stays = F.xxhash64(F.lit(salt), "a") < F.xxhash64(F.lit(salt), "b")
    return best.select(F.col("a").alias("node"),
                       F.when(stays, F.col("a")).otherwise(F.col("b")).alias("target"))


def _redraw(links: DataFrame, moves: DataFrame) -> DataFrame:
    """Edges between the chosen nodes, each in both directions, once."""
    first = links.join(moves, F.col("a") == F.col("node")).select(F.col("target").alias("a"), "b")
    return (first.join(moves, F.col("b") == F.col("node"))
            .select("a", F.col("target").alias("b")).where(F.col("a") != F.col("b")).distinct())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): component is the smallest node id in the node's component.

    ``src`` and ``dst`` must share one orderable type. Every endpoint of an edge is a node, also of
    an edge from a node to itself; edges with a missing endpoint are ignored.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    both_ways = landed(pairs.unionByName(
        pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    links, rounds = both_ways.where(F.col("a") != F.col("b")), []
    while not links.isEmpty():
        moves = landed(_moves(links, len(rounds)), "moves")
        links = landed(_redraw(links, moves), "links")
        rounds.append(moves)

    labels = both_ways.select(F.col("a").alias("node")).distinct()
    if not rounds:
        return labels.withColumn("component", F.col("node"))
    ends = rounds.pop()
    for moves in reversed(rounds):
        later = ends.select(F.col("node").alias("via"), F.col("target").alias("end"))
        ends = moves.join(later, F.col("target") == F.col("via"), "left").select(
            "node", F.coalesce("end", "target").alias("target"))
    ends = landed(ends, "ends")
    smallest = landed(ends.groupBy("target").agg(F.min("node").alias("component")), "smallest")
    found = ends.join(smallest, "target").select("node", "component")
    alone = labels.join(ends.select("node"), "node", "left_anti")
    return found.unionByName(alone.withColumn("component", F.col("node")))
