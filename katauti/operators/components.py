"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration every node is hashed and picks the node with the minimum hash among itself and its neighbours as
its representative. The edges are then rewritten between representatives. The graph shrinks by a constant factor
regardless of its shape, so even a long chain takes a logarithmic number of iterations and the total work is linear.
Neighbours are only ever aggregated, so high-degree nodes add no extra cost. Each task first applies path compression
to its local edges, which saves most of the iterations.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from katauti.operators import stars
from katauti.operators.joins import lookup
from katauti.storage import stage

cloudpickle.register_pickle_by_value(stars)


def _with_node_hashes(edges: DataFrame, seed: int) -> DataFrame:
    return edges.selectExpr(
        f"xxhash64({seed}, left) AS left_draw",
        "left",
        f"xxhash64({seed}, right) AS right_draw",
        "right",
    )


def _simplify_edges(edges: DataFrame, seed: int) -> DataFrame:
    canonical_edges = edges.where("left != right").selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right"
    )
    return stage(
        _with_node_hashes(canonical_edges.distinct(), seed).mapInArrow(
            stars.to_stars, "left string, right string"
        ),
        "edges",
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = _with_node_hashes(edges, seed).selectExpr(
        "explode(array(left, right)) AS node",
        "least(struct(left_draw AS draw, left AS node), struct(right_draw AS draw, right AS node)) AS choice",
    )
    return stage(
        endpoints.groupBy("node").agg(F.min("choice")["node"].alias("component")),
        "leaders",
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    joined = lookup(df, representatives.toDF(column, "_leader"), [column])
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` linked by a ``left``/``right`` edge to its ``component``, identified by a member node."""
    mappings: list[DataFrame] = []
    edges = _simplify_edges(edges, seed=0)
    while not mappings or not edges.isEmpty():
        representatives = _choose_representatives(edges, seed=len(mappings))
        mappings.append(representatives)
        edges = _simplify_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "left", representatives), "right", representatives
            ),
            seed=len(mappings),
        )
    components = mappings.pop()
    for representatives in reversed(mappings):
        components = _relabel_nodes(representatives, "component", components)
    return components
