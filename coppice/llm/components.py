"""Distributed connected components for graphs too large to fit in memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from coppice.operators.frames import SizedFrame, materialize
from coppice.operators.joins import lookup_join


def connected_components(input_edges_df: DataFrame) -> SizedFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges_df`` has two columns of any orderable type. Each iteration sets a node's parent to
    its smallest neighbour and moves every edge to the parents of its endpoints (Liu and Tarjan,
    2019). This halves path lengths until every component is a star. Each iteration is checkpointed.
    """
    edges_df = materialize(
        _canonicalize_edges(input_edges_df.toDF("one", "other"))
    ).frame
    while True:
        parents = materialize(
            edges_df.groupBy("node").agg(F.min("lower").alias("root"))
        )
        joined_df = lookup_join(edges_df, parents, ["node"], "inner")
        joined_df = lookup_join(
            joined_df, parents.renamed("lower", "above"), ["lower"], keys_like=edges_df
        )
        relinked_df = joined_df.selectExpr(
            "if(lower = root, node, root) AS one",
            "coalesce(above, lower) AS other",
            "lower != root OR above IS NOT NULL AS moved",
        )
        checkpoint = materialize(relinked_df, changes=count_if("moved"))
        if not checkpoint.totals["changes"]:
            return parents
        edges_df = _canonicalize_edges(checkpoint.frame)


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS lower")
        .distinct()
    )
