"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from corpuslake.llm.tasks import Batches, Columns, coalesce_small_table, map_batches
from corpuslake.llm.workspace import Workspace


def find_connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves are omitted. Each iteration first contracts every batch of edges into stars, so
    a node gets at most one parent per batch, regardless of its degree. It then keeps each node's
    smallest parent, hooks its other parents onto that one, and applies pointer jumping to halve the
    depth of every tree. No task has to hold a whole component.
    """
    edges = edge_list.toDF("node", "parent").withColumn("moved", lit(True))
    while True:
        # Sort so that a retried task produces the same batches.
        sorted_edges = coalesce_small_table(edges).sortWithinPartitions(
            "parent", "node", "moved"
        )
        stars = map_batches(
            sorted_edges, _contract_edges, "node bigint, parent bigint, moved boolean"
        )
        with_min_parent = stars.withColumn(
            "least", F.min("parent").over(Window.partitionBy("node"))
        )
        needs_hook = col("parent") != col("least")
        stored, totals = workspace.store_with_totals(
            coalesce_small_table(with_min_parent),
            unsettled=count_if(col("moved") | needs_hook),
        )
        forest = (
            stored.filter(~needs_hook)
            .select("node", col("least").alias("root"))
            .distinct()
        )
        if not totals["unsettled"]:
            return forest
        edges = stored.join(forest.toDF("parent", "above"), "parent", "left").select(
            when(needs_hook, col("least")).otherwise(col("node")).alias("node"),
            coalesce("above", "parent").alias("parent"),
            (needs_hook | col("above").isNotNull()).alias("moved"),
        )


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        edges = np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()])
        nodes, endpoints = np.unique(edges, return_inverse=True)
        roots = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        children = np.flatnonzero(nodes != nodes[roots])
        moved = np.full(len(children), batch["moved"].true_count > 0)
        yield {
            "node": nodes[children],
            "parent": nodes[roots[children]],
            "moved": moved,
        }
