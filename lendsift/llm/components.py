"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with its minimum-hash neighbour and merges nodes that share a
label. The graph shrinks by a constant factor, so even long chains converge in a logarithmic number
of iterations. Nodes, edges and components are never collected to the driver.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsift.operators.joins import SaltedJoin, join_on_key
from lendsift.sources.workspace import ScratchSpace

NODE = "node"
COMPONENT = "component"
_EDGE_COLUMNS = ("low", "high")


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one row per connected ``node`` with its ``component``, labelled by a member node.

    ``input_edges`` has two columns of the same type. Direction and duplicate edges don't affect the
    result. Self-loops and edges with a null endpoint are ignored; if no edges remain, the result is
    empty. Each iteration is materialized in ``scratch``, and joins salt high-degree nodes.
    """
    edges = scratch.store(_to_undirected(input_edges.toDF(*_EDGE_COLUMNS)), "edges")
    label_history = []
    while not edges.isEmpty():
        label_history.append(
            scratch.store(_min_hash_neighbours(edges, len(label_history)), "names")
        )
        edges = scratch.store(
            _to_undirected(_relabel_edges(edges, label_history[-1])), "edges"
        )

    components = label_history.pop() if label_history else edges.toDF(NODE, COMPONENT)
    for labels in reversed(label_history):
        joined_df = join_on_key(
            labels, components.toDF(COMPONENT, "final"), COMPONENT, "left"
        )
        final_label = F.coalesce("final", COMPONENT).alias(COMPONENT)
        components = scratch.store(joined_df.select(NODE, final_label), "components")
    return components


def _to_undirected(edges: DataFrame) -> DataFrame:
    canonical_df = edges.filter("low != high").select(
        F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS)
    )
    return canonical_df.toDF(*_EDGE_COLUMNS).distinct()


def _min_hash_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's minimum-hash neighbour, with the hash seeded by ``iteration``.

    On even iterations a node counts as its own neighbour, which collapses pairs and cliques. On
    odd iterations it doesn't, which merges all the leaves of a hub at once.
    """
    endpoint_pairs = [
        (src, dst)
        for src in _EDGE_COLUMNS
        for dst in _EDGE_COLUMNS
        if src != dst or iteration % 2 == 0
    ]
    pairs = [
        F.struct(F.col(src).alias(NODE), F.col(dst).alias("name"))
        for src, dst in endpoint_pairs
    ]
    min_neighbour = F.min_by("name", F.xxhash64("name", F.lit(iteration)))
    return (
        edges.select(F.inline(F.array(*pairs)))
        .groupBy(NODE)
        .agg(min_neighbour.alias(COMPONENT))
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    result_df = edges
    for endpoint in _EDGE_COLUMNS:
        # Detect skewed keys on the materialized edges to avoid running the first join twice.
        join = SaltedJoin.of(
            edges, labels.toDF(endpoint, "name"), endpoint, unique_right=True
        )
        result_df = (
            replace(join, left=result_df)
            .rows()
            .withColumn(endpoint, F.col("name"))
            .drop("name")
        )
    return result_df
