"""Connected components of a graph by randomized contraction.

Each round, every node moves to the neighbour (or itself) that comes first in
a random order, then follows that node's own move.  Edges are rewritten to the
nodes' new places; edges inside one place disappear, and with them every
component that has settled.  The order is drawn anew each round, so long
chains shrink by a constant share per round whatever their ids are.  The
remaining edges are saved in the shared folder after each round, which keeps
lineage short when executors are lost.  All joins are merge joins, so no table
that grows with the graph is gathered in Spark's driver, round after round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.workspace import materialize


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with an edge to another one.

    ``component`` is the smallest node of the component.  Edges may come in
    either direction or repeated; loops and edges with a NULL end are ignored.
    """

    def linked(left: Column, right: Column, frame: DataFrame) -> DataFrame:
        both = F.array(
            F.struct(left.alias("a"), right.alias("b")), F.struct(right.alias("a"), left.alias("b"))
        )
        return materialize(frame.where(left != right).select(F.inline(both)).distinct(), "component_edges")

    open_edges = linked(F.col(a), F.col(b), edges)
    moves: list[DataFrame] = []
    while not open_edges.isEmpty():
        turn = len(moves)

        def first(node: Column) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), node).alias("order"), node.alias("node"))

        chosen = materialize(
            open_edges.groupBy("a").agg(F.min(first(F.col("b"))).alias("b")).select("a", F.least(first(F.col("a")), F.col("b"))["node"].alias("b")),
            "component_moves",
        )
        follow = chosen.select(F.col("a").alias("b"), F.col("b").alias("next"))
        move = materialize(chosen.join(follow.hint("merge"), "b").select("a", F.col("next").alias("place")), "component_moves")
        moves.append(move)
        open_edges = linked(
            F.col("pa"),
            F.col("pb"),
            open_edges.join(move.withColumnRenamed("place", "pa").hint("merge"), "a").join(
                move.select(F.col("a").alias("b"), F.col("place").alias("pb")).hint("merge"), "b"
            ),
        )
    if not moves:
        return open_edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    places = moves[0].withColumnRenamed("a", "node")
    for move in moves[1:]:
        # Nodes of settled components no longer move.
        later = move.select(F.col("a").alias("place"), F.col("place").alias("next")).hint("merge")
        places = places.join(later, "place", "left").select("node", F.coalesce("next", "place").alias("place"))
    places = materialize(places, "component_places")
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest.hint("merge"), "place").select("node", "component")
