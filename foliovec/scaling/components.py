"""Connected components by randomised contraction.

Following Bögeholz, Brand and Todor, "In-database connected component analysis" (2020): in each
step every node merges into its first neighbour under a new random order. The graph shrinks by
a constant fraction per step regardless of topology, so even a long chain needs only a logarithmic
number of steps. Once the remaining edges fit in one task, they are labelled with union-find.
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliovec.scaling.joins import lookup_join
from foliovec.scaling.sizes import limit
from foliovec.storage.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` in the undirected edges (`left`, `right`).

    The label is one of the component's nodes. Nodes with only self-loops are excluded.
    """
    return _label_components(edges, step=0)


def _label_components(edges: DataFrame, step: int) -> DataFrame:
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    edges = materialize(
        edges.filter("`left` != `right`").select(*endpoints).distinct(), "edges"
    )
    if edges.count() <= limit(edges.sparkSession, "rowsPerTask"):
        id_type = edges.schema["left"].dataType.simpleString()
        labels = edges.coalesce(1).mapInArrow(
            _union_find, f"node {id_type}, component {id_type}"
        )
        return materialize(labels, "components")

    merges = materialize(_choose_merges(edges, step), "merges")
    for side, other_side in (("left", "right"), ("right", "left")):
        side_merges = merges.withColumnsRenamed(
            {"node": side, "merged": f"merged_{side}"}
        )
        edges = lookup_join(edges, side_merges, [side], "inner", spread_by=[other_side])
    contracted = edges.selectExpr("merged_left AS `left`", "merged_right AS `right`")
    contracted_labels = _label_components(contracted, step + 1).withColumnRenamed(
        "node", "merged"
    )
    labels = lookup_join(
        merges, contracted_labels, ["merged"], "left", spread_by=["node"]
    )
    component = F.coalesce("component", "merged").alias("component")
    return materialize(labels.select("node", component), "components")


def _choose_merges(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(step), side).alias("draw"), F.col(side).alias("merged")
        )
        for side in ("left", "right")
    ]
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["merged"].alias("merged"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[Hashable, Hashable] = {}

    def find(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for left, right in zip(
            batch["left"].to_pylist(), batch["right"].to_pylist(), strict=True
        ):
            root = find(right)
            parent[find(left)] = root
    if nodes := list(parent):
        columns = [
            pa.array(values, batch["left"].type) for values in (nodes, map(find, nodes))
        ]
        yield pa.record_batch(columns, names=["node", "component"])
