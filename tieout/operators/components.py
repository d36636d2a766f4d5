"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of n edges takes
about log n iterations, and a node's neighbours are only aggregated to their minimum, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.joins import aggregate_per_key, join_to_aggregate
from tieout.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots themselves get no row.

    ``input_edges`` must have two non-null columns of the same orderable type.
    """
    endpoint_cols = input_edges.columns
    edges = _deduplicate_edges(
        input_edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("node") != F.col("root"))
    return materialize(
        aggregate_per_key(without_self_loops, edges.columns, F.count("*")).select(
            edges.columns
        )
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_per_key(edges, ["node"], F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return _deduplicate_edges(
        join_to_aggregate(edges, min_neighbours, ["root"], "left").select(
            "node", F.coalesce("least", "root").alias("root")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min_neighbour = join_to_aggregate(edges, _get_min_neighbours(edges), ["node"])
    return _deduplicate_edges(
        with_min_neighbour.select(new_node.alias("node"), F.col("least").alias("root"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "id")
    has_outgoing_edge = F.bool_or(F.col("end") == "node")
    degrees = aggregate_per_key(
        endpoints,
        ["id"],
        has_outgoing_edge.alias("points"),
        F.count("*").alias("degree"),
    )
    return degrees.filter(F.col("points") & (F.col("degree") > 1)).isEmpty()
