"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomatlas.sources.sinks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``; order, repeats and links to oneself do not
    matter, and links with a null end are ignored.

    Every round hooks each node to its smallest neighbour if that is smaller, follows the hooks
    to their roots by pointer jumping, and replaces the nodes of every link by their roots.  A
    node that is not yet a root's only member hooks within two rounds, so the number of
    components left at least halves every two rounds, in whatever order a chain is numbered.
    Links inside one component vanish, so the rounds also shrink.  There is no round limit.

    Every step is written as a table and read back.  A checkpoint would keep the planner's guess
    of the table's size, which each join squares; files state their true size.
    """
    rest = stored(_ordered(links), "component-links")
    nodes = rest.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    found = stored(nodes.select("node", F.col("node").alias("component")), "component-nodes")
    while not rest.isEmpty():
        roots = _roots(rest.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root")))
        found = stored(found.join(roots.withColumnRenamed("node", "component"), "component", "left")
                       .select("node", F.coalesce("root", "component").alias("component")), "component-nodes")
        for end in ("a", "b"):
            rest = (rest.join(roots.withColumnRenamed("node", end), end, "left")
                    .withColumn(end, F.coalesce("root", end)).drop("root"))
        rest = stored(_ordered(rest), "component-links")
    return found


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the smaller node first, without links to oneself."""
    return (links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _roots(hooks: DataFrame) -> DataFrame:
    """Follow each node's hook to the end of its chain, halving the distance every time."""
    hooks = stored(hooks, "component-hooks")
    while True:
        further = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = stored(hooks.join(further, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "component-hooks")
        hooks = jumped.select("node", "root")
        if jumped.where("moved").isEmpty():
            return hooks
