"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from airshed.operators.joins import lookup_join
from airshed.scratch import Workspace, materialize


def connected_components(
    edges_df: DataFrame, persist_fn: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Label each `node` of the undirected edges `(src, dst)` with its `component`, the ID of a member node.

    In each iteration, every node points to the lowest-ranked node among itself and its neighbours, then
    merges into the node two hops along those pointers. Ranks are rehashed each time, so the graph shrinks
    by a constant factor regardless of topology. The iteration count is logarithmic in the component size,
    even for a chain, and no iteration adds edges.

    The result is persisted with `persist_fn`, and intermediate files are deleted.
    """
    mappings = []
    with Workspace(edges_df.sparkSession) as workspace:
        graph_df, edge_count = workspace.keep_counted(edges_df.select("src", "dst"))
        while edge_count or not mappings:
            mappings.append(
                workspace.keep(
                    _compress_paths(
                        _find_min_rank_neighbours(graph_df, seed=len(mappings))
                    )
                )
            )
            graph_df, edge_count = workspace.keep_counted(
                _contract_graph(graph_df, mappings[-1])
            )

        # Compose the mappings in reverse, starting with the smallest, to keep the joins small.
        components_df = mappings.pop()
        for mapping_df in reversed(mappings):
            joined_df = lookup_join(
                mapping_df, components_df.toDF("component", "final"), ["component"]
            )
            components_df = joined_df.select(
                "node", coalesce("final", "component").alias("component")
            )
        return persist_fn(components_df)


def _find_min_rank_neighbours(graph_df: DataFrame, seed: int) -> DataFrame:
    def rank_node(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("rank"), col(node_col).alias("node")
        )

    min_endpoint = least(rank_node("src"), rank_node("dst")).alias("lower_end")
    endpoints_df = graph_df.select(
        explode(array("src", "dst")).alias("node"), min_endpoint
    )
    return endpoints_df.groupBy("node").agg(
        min_by("lower_end.node", "lower_end.rank").alias("component")
    )


def _compress_paths(pointers_df: DataFrame) -> DataFrame:
    two_hop_df = lookup_join(
        pointers_df, pointers_df.toDF("component", "onward"), ["component"]
    )
    return two_hop_df.select("node", col("onward").alias("component"))


def _contract_graph(graph_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    relabelled_df = lookup_join(
        lookup_join(graph_df, mapping_df.toDF("src", "a"), ["src"]),
        mapping_df.toDF("dst", "b"),
        ["dst"],
    )
    cross_edges_df = relabelled_df.filter(col("a") != col("b"))
    return cross_edges_df.select(
        least("a", "b").alias("src"), greatest("a", "b").alias("dst")
    ).distinct()
