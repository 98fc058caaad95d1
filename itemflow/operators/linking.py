"""Single-linkage clustering of vectors using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from itemflow.operators.components import connected_components
from itemflow.operators.embedding import aggregate_by_vector
from itemflow.operators.joins import skew_safe_join
from itemflow.runtime import materialize
from itemflow.search import VectorIndex


def find_connected_groups(entries: DataFrame, max_distance: float) -> DataFrame:
    """Assign each entry the lowest `entry_id` in its connected component as `group_id`.

    To avoid enumerating every pair in a cluster, each entry is first mapped to an anchor: the
    oldest entry within `max_distance`. A dense cluster has few anchors, and only the edges between
    anchors need to be traversed.
    """
    vectors = entries.select("entry_id", "embedding")
    anchor_index = VectorIndex(
        vectors.withColumnRenamed("entry_id", "anchor"), "anchor"
    )
    anchored = materialize(anchor_index.oldest(vectors, "entry_id", max_distance))
    distinct_vectors = aggregate_by_vector(anchored, apart=["anchor"]).drop(
        "vector_key"
    )
    edges = VectorIndex(
        distinct_vectors.withColumnRenamed("anchor", "other"), "other"
    ).within(distinct_vectors, max_distance)
    roots = connected_components(edges.select("anchor", "other")).withColumnRenamed(
        "node", "anchor"
    )
    return skew_safe_join(anchored, roots, "anchor", "left").select(
        "entry_id", coalesce("root", "anchor").alias("group_id")
    )
