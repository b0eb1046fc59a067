"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
is logarithmic in path length, the edge count never grows, and a node's neighbours are never
collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, greatest, least

from carelake.operators.joins import lookup_join
from carelake.storage.scratch import materialize, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Root nodes, including all isolated nodes, are omitted.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter("high <> low").distinct(), "edges")
    while not _is_forest_of_stars(edges):
        previous_edges = edges
        edges = materialize(
            _small_star(_large_star(edges), keyed_like=edges).distinct(), "edges"
        )
        release(previous_edges)
    return edges.toDF("node", "root")


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame, keyed_like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(
        edges, _smallest_neighbours(edges), ["high"], keyed_like=keyed_like
    )
    return joined.selectExpr("IF(low = smallest, high, low) AS high", "smallest AS low")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    return (
        endpoints.groupBy("node")
        .agg(expr("count(*) > 1 AND bool_or(side = 'high')").alias("is_inner"))
        .agg(count_if("is_inner"))
        .first()[0]
    ) == 0
