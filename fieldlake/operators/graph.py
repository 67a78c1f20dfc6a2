"""Connected components by iterative contraction, for graphs of any diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020), with each task merging its local
edges before the shuffle. The graph shrinks geometrically with each iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.kernels import label_connected_components
from fieldlake.sources.scratch import materialize

EDGES_PER_TASK = 500_000

_COMPONENT_SCHEMA = "rank bigint, node bigint, tenant_id string, component bigint"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each non-isolated node, given ``tenant_id, node, other`` edges.

    Each component is identified by an arbitrary member node. A task merges at most about
    ``edges_per_task`` edges at once, and the graph is contracted until it fits within that limit.
    """
    merge_locally = partial(_find_local_components, limit=edges_per_task)
    contractions = []
    edges = _canonicalize_edges(edges)
    while edges.count() > edges_per_task:
        # Nearby ids tend to be linked, so range partitioning resolves most components in one pass.
        partitioned = edges.repartitionByRange(*edges.columns).sortWithinPartitions(
            "tenant_id", "node"
        )
        min_rank_component = F.min_by("component", "rank").alias("component")
        local_components = merge_locally(partitioned, seed=len(contractions))
        contractions.append(
            materialize(
                local_components.groupBy("tenant_id", "node").agg(min_rank_component)
            )
        )
        partly_relabelled = with_component(edges, contractions[-1], "node")
        edges = _canonicalize_edges(
            with_component(partly_relabelled, contractions[-1], "other")
        )

    final_contraction = merge_locally(edges.coalesce(1), seed=len(contractions))
    components = materialize(final_contraction.select("tenant_id", "node", "component"))
    for contraction in reversed(contractions):
        components = materialize(with_component(contraction, components, "component"))
    return components


def with_component(df: DataFrame, components: DataFrame, column: str) -> DataFrame:
    """Replace each node id in ``column`` with its component id. Isolated nodes keep their id."""
    lookup = components.selectExpr(
        "tenant_id", f"node AS {column}", "component AS _component"
    )
    return (
        df.join(lookup, ["tenant_id", column], "left")
        .withColumn(column, F.coalesce("_component", column))
        .select(*df.columns)
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = ("least(node, other) AS node", "greatest(node, other) AS other")
    return materialize(
        edges.where("node != other")
        .selectExpr("tenant_id", *sorted_endpoints)
        .distinct()
    )


def _find_local_components(edges: DataFrame, seed: int, limit: int) -> DataFrame:
    """Map each node to its lowest-ranked connected node in each chunk of about ``limit`` edges."""

    def label_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        node_columns = ["rank", "node", "tenant_id"]
        other_endpoints = chunk[["other_rank", "other", "tenant_id"]].set_axis(
            node_columns, axis=1
        )
        endpoint_groups = pd.concat([chunk[node_columns], other_endpoints]).groupby(
            node_columns, sort=True
        )
        nodes = endpoint_groups.size().index.to_frame(index=False)
        root_indices = label_connected_components(
            len(nodes), *endpoint_groups.ngroup().to_numpy().reshape(2, -1)
        )
        roots = nodes.iloc[root_indices].reset_index(drop=True)
        return nodes.assign(component=roots["node"], rank=roots["rank"])

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= limit:
                yield label_chunk(pd.concat(buffer))
                buffer = []
        if buffer:
            yield label_chunk(pd.concat(buffer))

    return (
        edges.withColumn("rank", F.xxhash64(F.lit(seed), "node"))
        .withColumn("other_rank", F.xxhash64(F.lit(seed), "other"))
        .mapInPandas(label_partition, _COMPONENT_SCHEMA)
    )
