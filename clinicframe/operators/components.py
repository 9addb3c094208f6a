"""Connected components of a graph given as an edge table.

Each round rewires edges towards smaller node ids in two steps ("large star": every
neighbour above a node links to the smallest node around it; "small star": a node and
its smaller neighbours link to the smallest of them). Paths shorten with every round, so
the number of rounds grows with the logarithm of the longest chain, not with its length.
All steps are joins and ``min`` aggregates; a hub's edges are combined map-side and its
join partition can be split, and nothing but one row of totals reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicframe.session import stored


def _star(links: DataFrame) -> DataFrame:
    """(node, near) pairs with the smallest node found around each node."""
    lowest = links.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("low"))
    return links.join(lowest, "node")


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row per node that has an edge: (node, component), the component's smallest node.

    Rows with a null end and edges from a node to itself alone link nothing; a node with
    only such edges is still returned when its id is not null. An empty table gives no rows.
    """
    ends = edges.select(F.col(left).alias("node"), F.col(right).alias("near")).dropna()
    alone = ends.filter("node = near").select("node", F.col("node").alias("component"))
    pairs = stored(
        ends.filter("node != near")
        .select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")).distinct(),
        "component-edges",
    )
    seen = None
    while True:
        totals = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if totals == seen:
            break
        seen = totals
        both = pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = _star(both).filter("near > node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
        small = _star(large)
        pairs = stored(
            small.select(F.explode(F.array("node", "near")).alias("node"), F.col("low").alias("near"))
            .filter("node != near").distinct(),
            "component-edges",
        )
    roots = pairs.select(F.col("near").alias("node"), F.col("near").alias("component"))
    return pairs.select("node", F.col("near").alias("component")).unionByName(roots).unionByName(
        alone.join(pairs, "node", "left_anti").join(roots, "node", "left_anti")).distinct()
