"""Distributed connected components for graphs that need not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from saleyard.operators.joins import fits_broadcast, lookup_join
from saleyard.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``high > low`` to ``root``, its component's smallest node.

    A node's parent is its smallest lower neighbour. Each iteration redirects parent edges to the
    grandparent and moves all other edges to the parents of their endpoints, until only stars remain
    (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019). The
    edge count never increases, and path lengths halve in each iteration.
    """
    high = col("high")
    low = col("low")
    parent = col("parent")
    edges = materialize(edges.select(high, low, lit(True).alias("moved")).distinct())
    while not edges.filter("moved").isEmpty():
        parents = materialize(edges.groupBy(high).agg(F.min(low).alias("parent")))
        can_broadcast = fits_broadcast(parents)
        joined = lookup_join(edges, parents, ["high"], small=can_broadcast)
        joined = lookup_join(
            joined, parents.toDF("low", "beyond"), ["low"], small=can_broadcast
        )
        src = when(low == parent, high).otherwise(parent)
        dst = coalesce("beyond", low)
        updated_edges = joined.filter(src != dst).select(
            greatest(src, dst).alias("high"),
            least(src, dst).alias("low"),
            ((src != high) | (dst != low)).alias("moved"),
        )
        edges = materialize(
            updated_edges.groupBy(high, low).agg(F.max("moved").alias("moved"))
        )
    return (
        edges.select(high, low)
        .union(edges.select(low, low).distinct())
        .toDF("node", "root")
    )
