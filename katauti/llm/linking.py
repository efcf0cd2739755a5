"""Find connected components of similar items that share buckets, without enumerating all pairs in a bucket.

A pair needs no comparison once its items are known to be connected. In each iteration, a bucket therefore samples a
few *pivots* from outside its largest component, compares only those with its other members, and then drops them. A
bucket is resolved when its remaining members form one component. Even a huge group of duplicates is connected by its
first few pivots, and only members that really differ are compared further, with more pivots each iteration. No edge
that affects the components is missed.

Only DataFrame aggregations and joins are used, so a skewed bucket is distributed across tasks like any other rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    max_by,
    shiftrightunsigned,
    xxhash64,
)

from katauti.llm.documents import materialize
from katauti.operators.joins import lookup


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the values of ``column`` using the two-column ``mapping`` table, leaving unmatched values unchanged."""
    joined = lookup(df, mapping.toDF(column, "followed"), [column])
    return joined.withColumn(column, coalesce("followed", column)).drop("followed")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour or that node's min-hash neighbour, whichever has the lower hash."""
    directed_edges = edges.selectExpr(
        "inline(array(struct(left AS node, right AS next), struct(right AS node, left AS next)))"
    )
    min_neighbours = directed_edges.groupBy("node").agg(
        expr(f"min_by(next, xxhash64({seed}, next)) AS next")
    )
    two_hops = lookup(min_neighbours, min_neighbours.toDF("next", "beyond"), ["next"])
    return two_hops.selectExpr(
        "node",
        f"IF(xxhash64({seed}, next) < xxhash64({seed}, beyond), next, beyond) AS component",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between distinct numeric ``left`` and ``right`` ids.

    A component is identified by one of its nodes. Each iteration fully contracts stars and cliques and shrinks any
    other graph by a constant factor, so the number of iterations is logarithmic.
    """
    leader_maps: list[DataFrame] = []
    edges = materialize(edges, "links")
    while not leader_maps or not edges.isEmpty():
        leader_maps.append(
            materialize(_select_leaders(edges, seed=len(leader_maps)), "leaders")
        )
        contracted = _remap_column(
            _remap_column(edges, "left", leader_maps[-1]), "right", leader_maps[-1]
        ).where("left != right")
        edges = materialize(contracted.distinct(), "links")
    components = leader_maps.pop()
    for leaders in reversed(leader_maps):
        components = _remap_column(leaders, "component", components)
    return materialize(components, "components") if leader_maps else components


class BucketSearch:
    """State of the iterative search over ``members``: distinct ``bucket`` and ``node`` rows, with any other columns.

    Until :attr:`done`, the caller compares each pivot in :attr:`members` with the rest of its bucket and passes the
    resulting edges to :meth:`merge`. Those rows also have ``component``, the node's current component; ``crowded``,
    whether the bucket may need another iteration; and ``hub``, the bucket's maximum node id, which heavily overlapping
    buckets tend to share. ``hopeless`` is a SQL aggregate expression for pruning buckets, and must be true only if no
    two members of the bucket can be linked.
    """

    def __init__(
        self,
        members: DataFrame,
        num_pivots: int,
        growth_factor: int,
        hopeless: str = "false",
    ):
        self._columns = members.columns
        self._pivots = num_pivots
        self._growth = growth_factor
        self._merges: list[DataFrame] = []
        num_outside_largest = expr(f"IF({hopeless}, 0, count(*) - 1) AS outsiders")
        buckets = (
            members.groupBy("bucket")
            .agg(F.max("node").alias("largest"), num_outside_largest)
            .where("outsiders > 0")
        )
        candidates = members.join(materialize(buckets, "shared-buckets"), "bucket")
        self._open(
            candidates.withColumns({"component": col("node"), "hub": col("largest")})
        )

    def _open(self, df: DataFrame) -> None:
        # Sample by the hash of the node alone, so heavily overlapping buckets pick mostly the same pivots.
        uniform_hash = shiftrightunsigned(xxhash64("node"), 11) / float(2**53)
        is_pivot = (col("component") != col("largest")) & (
            uniform_hash * col("outsiders") < self._pivots
        )
        df = df.withColumns(
            {"pivot": is_pivot, "crowded": col("outsiders") > self._pivots}
        ).drop("outsiders")
        self.members = materialize(df, "open-buckets")
        self.done = self.members.isEmpty()

    def merge(self, edges: DataFrame) -> None:
        """Finish an iteration by merging along ``edges``, which connect distinct ``left`` and ``right`` components."""
        self._merges.append(connected_components(edges))
        remaining = self.members.where("crowded AND NOT pivot").select(
            *self._columns, "component"
        )
        if remaining.isEmpty():
            self.done = True
            return
        remapped = _remap_column(remaining, "component", self._merges[-1])
        buckets = (
            remapped.groupBy("bucket", "component")
            .agg(count("*").alias("size"), F.max("node").alias("hub"))
            .groupBy("bucket")
            .agg(
                max_by("component", "size").alias("largest"),
                (F.sum("size") - F.max("size")).alias("outsiders"),
                F.max("hub").alias("hub"),
            )
        )
        self._pivots *= self._growth
        self._open(
            lookup(remapped, buckets.where("outsiders > 0"), ["bucket"], "inner")
        )

    def with_components(self, df: DataFrame) -> DataFrame:
        """Add a ``component`` column to ``df`` with the component found so far for each ``node``."""
        df = df.withColumn("component", col("node"))
        if not self._merges:
            return df
        mapping = self._merges[0]
        for next_mapping in self._merges[1:]:
            mapping = (
                _remap_column(mapping, "component", next_mapping)
                .unionByName(next_mapping)
                .distinct()
            )
        return _remap_column(df, "component", mapping)
