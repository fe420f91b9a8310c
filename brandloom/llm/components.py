"""Distributed connected components, for graphs that need not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandloom.operators.joins import look_up, look_up_with_counts
from brandloom.sources.scratch import materialize, staging


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Given edges (node, other), label each node with its component's smallest node as `root`.

    Root nodes are omitted from the result. In each iteration a node keeps only the edge to its
    smallest neighbour (its parent), relinks its other smaller neighbours to that parent, and then
    points to its grandparent. This pointer jumping halves long paths until only star graphs remain.
    """
    edge_cols = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    with staging() as stage:
        edges_df = stage(edges_df.filter("node != other").select(*edge_cols).distinct())
        while True:
            agg_exprs = F.min("other").alias("root"), F.count("*").alias("count")
            roots_df = stage(edges_df.groupBy("node").agg(*agg_exprs))
            grandparents_df = roots_df.selectExpr("node AS root", "root AS further")
            shortcuts_df = look_up(
                roots_df.drop("count"), grandparents_df, "root", "left"
            ).selectExpr(
                "node",
                "coalesce(further, root) AS other",
                "further IS NOT NULL AS moved",
            )
            branching_df = look_up_with_counts(
                edges_df, roots_df.filter("count > 1"), "node", "other"
            )
            relinked_df = branching_df.filter("other != root").selectExpr(
                "other", "root", "true"
            )
            grouped_edges = shortcuts_df.union(relinked_df).groupBy("node", "other")
            edges_df = stage(grouped_edges.agg(F.max("moved").alias("moved")))
            if edges_df.filter("moved").count() == 0:
                return materialize(roots_df.drop("count"))
