"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in component size, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from quotemill.operators.joins import lookup_join
from quotemill.session import checkpoint


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"], "left", spread_by=["node"])
    return joined.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach the node's other parents to that minimum."""
    joined = lookup_join(
        edges, _get_min_parents(edges), ["node"], "inner", spread_by=["parent"]
    )
    reparented = joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
    return reparented.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_status = endpoints.groupBy("node").agg(
        expr("count(*) > 1 AND any(has_parent) AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each connected `node` to its `component`, identified by the component's minimum node.

    Minimum nodes and isolated nodes are omitted from the result; each is its own component ID.
    """
    parent_edges = checkpoint(
        edges.select(greatest(src, dst).alias("node"), least(src, dst).alias("parent"))
        .filter("node != parent")
        .distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = checkpoint(_small_star(_large_star(parent_edges)))
    return parent_edges.withColumnRenamed("parent", "component")
