"""Connected components of a link table, in few rounds and for links of any shape.

Each round rewires every node to the smallest node near it, first from the
node's larger neighbours and then from its smaller ones, until every
component is a star around its smallest node.  The number of rounds grows
with the logarithm of the longest chain, so there is no limit on rounds.

Both joins of a round read stored tables, so Spark can split the rows of a
node that holds a large share of all links, and a lost executor costs only
its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.store import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (two columns of one type); the label is the smallest node reachable.

    Links may repeat, point either way or join a node to itself; rows with a
    NULL end are ignored.  A value shared by many nodes can be a node of its
    own, so that it costs one link per member; make it sort after the others.
    """
    left, right = (F.col(f"`{c}`") for c in links.columns)
    ends = links.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo")).where(
        left.isNotNull() & right.isNotNull()
    )
    edges = keep(ends.distinct(), "links")
    alone = edges.where("hi = lo").select(F.col("hi").alias("node"))
    edges, before = edges.where("hi > lo"), None
    while True:
        # Larger neighbours move to the smallest neighbour of the node they share.
        nearest = keep(
            edges.select(F.col("lo").alias("node"), F.col("lo").alias("near"))
            .union(edges.select("hi", "lo")).groupBy("node").agg(F.min("near").alias("least")), "links"
        )
        edges = edges.join(nearest, edges.lo == nearest.node).select("hi", F.col("least").alias("lo")).distinct()
        edges = keep(edges, "links")
        # Then each node's smaller neighbours move to the smallest of them.
        nearest = keep(edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least")), "links")
        moved = edges.join(nearest, edges.hi == nearest.node).where("lo > least").select(F.col("lo"), "least")
        edges = keep(nearest.union(moved).toDF("hi", "lo").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    labels = edges.toDF("node", "label")
    roots = labels.select("label").distinct().select(F.col("label").alias("node"), "label")
    found = labels.union(roots)
    return found.union(alone.join(found, "node", "left_anti").select("node", F.col("node").alias("label")))
