"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..workspace import saved


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node but the least, which names it.

    ``links`` has two columns of node numbers; direction, repeats, links of a
    node to itself and NULLs don't matter.  Returns ``node, component``.

    Every link is kept as (node, smaller node).  A round first gives each
    node its least neighbour as parent and moves its other links there, then
    lets every link skip to its parent's parent.  Both keep what is
    connected, and paths shrink by half, so rounds grow with the logarithm of
    the longest path.  Links never leave the cluster.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = saved(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("less")).distinct()
    )
    state = None
    while True:
        # Both sums fall with every change, so equal sums mean that nothing moved.
        now = edges.agg(
            F.count("node"), F.sum(F.col("node").cast("decimal(38,0)") + F.col("less"))
        ).first()
        if now == state:
            return edges.withColumnRenamed("less", "component")
        state = now
        least = F.min("less").over(Window.partitionBy("node"))
        pairs = edges.withColumn("parent", least).select(
            F.explode(
                F.array(
                    F.struct(F.col("node"), F.col("parent").alias("less")),
                    F.struct(F.col("less").alias("node"), F.col("parent").alias("less")),
                )
            ).alias("e")
        )
        hung = saved(pairs.select("e.*").where("node != less").distinct())
        # Both sides of the join are stored rows, so Spark can split the links of a node that most others lead to.
        parents = saved(hung.groupBy(F.col("node").alias("_node")).agg(F.min("less").alias("_up")))
        edges = saved(
            hung.join(parents, F.col("less") == F.col("_node"), "left")
            .select("node", F.coalesce("_up", "less").alias("less"))
            .distinct()
        )
