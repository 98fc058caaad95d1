"""Incrementally update each text's nearest match as entries are added to the catalog.

The stored catalog is searched once. After that, only each batch's new entries are searched, with
the search radius for each text bounded by the distance to its current match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from itemflow.functions.vectors import threshold_to_distance, similarity
from itemflow.operators.embedding import filter_valid_vectors
from itemflow.operators.matching import build_name_index
from itemflow.operators.queues import validate_additions, build_catalog_entries
from itemflow.operators.sequence import next_id
from itemflow.schemas import SIMILARITY_THRESHOLD
from itemflow.search import VectorIndex
from itemflow.sources.replay import Replay
from itemflow.sources.tables import Table
from itemflow.sources.warehouse import Warehouse
from itemflow.streaming.runner import start


def maintain_text_matches(
    additions: Replay,
    vectors_df: DataFrame,
    warehouse: Warehouse,
    threshold: float = SIMILARITY_THRESHOLD,
) -> StreamingQuery:
    """Append to the catalog and to `match_changes`, and upsert the lookup table `text_matches`.

    Micro-batch n is written as batch n + 1 of all three tables. The lookup table is written last,
    so on a retry either the changes are already written or the matches are still unmodified.
    """
    spark = warehouse.spark
    catalog = warehouse.catalog
    max_distance = threshold_to_distance(threshold)
    matches_table, changes_table = (
        Table(spark, warehouse.folder, name)
        for name in ("text_matches", "match_changes")
    )
    if not matches_table.batches():
        catalog_index = build_name_index(
            filter_valid_vectors(catalog.read(), warehouse.dimension())
        )
        matches_table.append(
            catalog_index.nearest(vectors_df, "raw_item", max_distance), batch=0
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_id + 1
        previous_batch_df = catalog.read_batches(
            [max(number for number in catalog.batches() if number < batch)]
        )
        entries_df = build_catalog_entries(
            validate_additions(batch_df, warehouse.dimension()),
            next_id(previous_batch_df, "entry_id", 0),
        )
        if not entries_df.isEmpty():
            catalog.append(entries_df, batch)
            changes_df = changes_table.append(
                _find_match_changes(
                    entries_df,
                    vectors_df,
                    matches_table.read_latest("raw_item"),
                    max_distance,
                ),
                batch,
            )
            matches_table.append(_get_final_matches(changes_df), batch)
            matches_table.snapshot_if_due("raw_item")

    return start(
        additions,
        process_batch,
        f"{changes_table.path}/_checkpoint",
        trigger_interval=None,
    )


def _find_match_changes(
    entries_df: DataFrame,
    vectors_df: DataFrame,
    matches_df: DataFrame,
    max_distance: float,
) -> DataFrame:
    """Return a row for each text and addition that yields a match strictly closer than all earlier ones."""
    improvable_df = matches_df.filter(~col("distance").eqNullSafe(0))
    distance_bound = coalesce("distance", lit(max_distance)).alias("to_beat")
    queries_df = vectors_df.join(
        improvable_df.select("raw_item", distance_bound), "raw_item"
    )
    candidates_df = VectorIndex(entries_df.drop("raw_item_name")).improving(
        queries_df, col("to_beat")
    )
    grouped_candidates = candidates_df.unionByName(
        matches_df.dropna(), allowMissingColumns=True
    ).groupBy("raw_item", "addition_id")
    # The current match has a null addition_id, so it sorts first.
    preceding_window = (
        Window.partitionBy("raw_item")
        .orderBy("addition_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    old_match, new_match = col("old"), col("new")
    return (
        grouped_candidates.agg(
            F.min(struct("distance", "entry_id", "processed_item_name")).alias("new")
        )
        .withColumn("old", F.min(new_match).over(preceding_window))
        .filter(
            col("addition_id").isNotNull()
            & (old_match.isNull() | (new_match.distance < old_match.distance))
        )
        .select(
            "raw_item",
            "addition_id",
            old_match.entry_id.alias("old_entry_id"),
            old_match.processed_item_name.alias("old_name"),
            new_match.entry_id.alias("new_entry_id"),
            new_match.processed_item_name.alias("new_name"),
            similarity(new_match.distance).alias("similarity"),
            "new.distance",
        )
    )


def _get_final_matches(changes_df: DataFrame) -> DataFrame:
    changes_df = changes_df.withColumnsRenamed(
        {"new_entry_id": "entry_id", "new_name": "processed_item_name"}
    )
    match = struct("distance", "entry_id", "processed_item_name")
    return (
        changes_df.groupBy("raw_item")
        .agg(F.min(match).alias("match"))
        .select("raw_item", "match.*")
    )
