"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.runtime.scratch import frees_scratch, materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's smallest node (``group_id``) and ``group_size``.

    ``edges`` must have two columns, one for each endpoint.
    """
    with_root = nodes.toDF("node").join(component_roots(edges), "node", "left")
    with_root = materialize(
        with_root.select("node", coalesce("root", "node").alias("root")), "roots"
    )
    components = with_root.groupBy("root").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return join_lookup(with_root, components, ["root"]).drop("root")


@frees_scratch
def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has a neighbour to the ``root`` that represents its component.

    In each iteration, every node merges into the node with the smallest hash among itself and its
    neighbours. This shrinks the graph by a constant factor regardless of topology, so even a long
    chain converges in O(log n) iterations. Edges of high-degree nodes are spread across tasks.
    """
    graph = materialize(edges.toDF("a", "b").where("a != b"), "edges")
    mappings = []
    while not graph.isEmpty():
        mappings.append(
            materialize(_choose_merge_targets(graph, seed=len(mappings)), "merges")
        )
        graph = materialize(_contract_graph(graph, mappings[-1]), "edges")

    # Compose the mappings in reverse, so each join is only as large as that iteration's graph.
    roots = mappings.pop() if mappings else graph
    for mapping in reversed(mappings):
        resolved = join_lookup(
            mapping, roots.toDF("target", "root"), ["target"], "left"
        )
        roots = materialize(
            resolved.selectExpr("node", "coalesce(root, target) AS root"), "roots"
        )
    return roots.toDF("node", "root")


def _choose_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    hashed = [
        struct(xxhash64(end, lit(seed)), col(end).alias("target")) for end in "ab"
    ]
    return (
        graph.select(
            explode(array("a", "b")).alias("node"), least(*hashed).alias("choice")
        )
        .groupBy("node")
        .agg(F.min("choice")["target"].alias("target"))
    )


def _contract_graph(graph: DataFrame, mapping: DataFrame) -> DataFrame:
    for end in "ab":
        graph = join_lookup(graph, mapping.toDF(end, f"to_{end}"), [end])
    return (
        graph.where("to_a != to_b")
        .select(least("to_a", "to_b").alias("a"), greatest("to_a", "to_b").alias("b"))
        .distinct()
    )
