"""Convert a partition's edges to star graphs with union-find. Runs on executors and imports nothing from the package."""

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa

MAX_EDGES_PER_BATCH = 200_000

Node = tuple[int, str]


def _find_root(parents: dict[Node, Node], node: Node) -> Node:
    while (parent := parents.get(node)) is not None:
        parents[node] = node = parents.get(parent, parent)
    return node


def to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the node with the lowest priority value in its local connected component.

    Each input row is an edge: the priority and name of the left node, followed by those of the right node.
    """
    edges = (
        edge
        for batch in batches
        for edge in zip(*batch.to_pydict().values(), strict=True)
    )
    for chunk in batched(edges, MAX_EDGES_PER_BATCH):
        parents: dict[Node, Node] = {}
        for edge in chunk:
            min_root, max_root = sorted(
                (_find_root(parents, edge[:2]), _find_root(parents, edge[2:]))
            )
            if min_root != max_root:
                parents[max_root] = min_root
        root_names = [_find_root(parents, node)[1] for node in parents]
        yield pa.record_batch(
            {"left": root_names, "right": [name for _, name in parents]}
        )
