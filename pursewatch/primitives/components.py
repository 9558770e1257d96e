"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame

from pursewatch.primitives.grouping import aggregate
from pursewatch.primitives.joins import join_lookup
from pursewatch.primitives.storage import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in an undirected edge list (``a``, ``b``).

    Each iteration merges every node into the lowest-hashing node among itself and its neighbours.
    The graph shrinks by a constant factor on average, so even a long chain takes O(log n)
    iterations, and no adjacency list is collected. A component's ID is one of its node IDs.
    """
    edges = materialise(edges.select("a", "b"))
    mappings = []
    for iteration in count():
        directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        hash_exprs = (
            f"struct(xxhash64({iteration}, {column}) AS lot, {column} AS id)"
            for column in directed_edges.columns
        )
        mapping = aggregate(
            directed_edges,
            ["node"],
            component=f"min(least({', '.join(hash_exprs)})).id",
        )
        mappings.append(materialise(mapping))
        edges = materialise(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
            .filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
    components = mappings.pop()
    while mappings:
        components = materialise(
            _relabel_nodes(mappings.pop(), "component", components)
        )
    return components


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace node IDs in ``column`` with component IDs, leaving unmapped nodes unchanged."""
    lookup = mapping.selectExpr(f"node AS {column}", "component AS merged_into")
    return join_lookup(df, lookup, [column], "left").selectExpr(
        f"* EXCEPT ({column}, merged_into)",
        f"coalesce(merged_into, {column}) AS {column}",
    )
