"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``(node, component)`` per node of the links ``(a, b)``; the component is one of its nodes.

    Every node joins that of its neighbours and itself which comes first in a
    random order, and the links are redrawn between the joined nodes. An order
    holds for two passes: the first gathers the nodes around a hub, the second
    joins them. A new one then keeps long chains from being worked off link by
    link, so the number of passes grows with the logarithm of the longest chain.
    Nothing but the question whether links are left reaches the driver. Links
    with a null end and links of a node to itself are ignored.
    """
    links = saved(links.select("a", "b").where("a <> b").distinct(), "components")
    joined = None
    passes = 0
    while joined is None or not links.isEmpty():
        order = F.lit(passes // 2)
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(
            F.struct(F.xxhash64("a", order).alias("place"), F.col("a").alias("node")),
            F.min(F.struct(F.xxhash64("b", order).alias("place"), F.col("b").alias("node"))),
        )
        parents = saved(both.groupBy("a").agg(first.getField("node").alias("parent")).toDF("node", "parent"), "components")
        links = saved(
            links.join(parents.toDF("a", "pa"), "a")
            .join(parents.toDF("b", "pb"), "b")
            .where("pa <> pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct(),
            "components",
        )
        if joined is None:
            joined = parents.toDF("node", "component")
        else:
            step = parents.toDF("component", "parent")
            joined = joined.join(step, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")
            )
        passes += 1
    return joined
