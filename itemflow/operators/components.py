"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from itemflow.operators.joins import skew_safe_join
from itemflow.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given pairs of bigint ids, map each `node` to the minimum id in its component, as `root`.

    Root nodes have no output row. The number of iterations is logarithmic in the length of the
    longest path, and no iteration collects a node's full adjacency list.
    """
    endpoint_cols = edges.columns
    contracted = _contract_edges(
        edges.select(
            greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
        )
    )
    while not _is_star_forest(contracted):
        contracted = _contract_edges(
            _small_star(materialize(_large_star(contracted).distinct()))
        )
    return contracted


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("middle")).agg(
        F.min("root").alias("lowest")
    )
    joined = skew_safe_join(
        edges.withColumnRenamed("root", "middle"), min_neighbours, "middle", "left"
    )
    return joined.select("node", coalesce("lowest", "middle").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return skew_safe_join(edges, min_neighbours, "node").select(
        source.alias("node"), col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select("node").union(edges.select("root").distinct())
    return endpoints.groupBy("node").count().filter(col("count") > 1).isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, then contract each batch locally to reduce iterations."""
    distinct_edges = edges.filter(col("node") != col("root")).distinct()
    return materialize(
        distinct_edges.mapInArrow(spanning_links, "node bigint, root bigint")
    )


def spanning_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use union-find to reduce each batch of (`node`, `root`) edges to at most one per node, preserving connectivity."""
    for batch in batches:
        parents: dict[int, int] = {}
        for edge in zip(*batch.to_pydict().values()):
            low, high = sorted(_find_root(parents, endpoint) for endpoint in edge)
            if low != high:
                parents[high] = low
        roots = [_find_root(parents, node) for node in parents]
        yield pa.record_batch(
            {"node": list(parents), "root": roots}, schema=batch.schema
        )


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
