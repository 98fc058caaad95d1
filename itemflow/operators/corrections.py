"""Build corrective catalog entries from human reviews of matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from itemflow.backends.base import Standardizer
from itemflow.functions.vectors import distance, threshold_to_distance
from itemflow.operators.joins import skew_safe_join
from itemflow.operators.naming import standardize_texts
from itemflow.operators.sequence import number_rows
from itemflow.runtime import materialize
from itemflow.schemas import SIMILARITY_THRESHOLD
from itemflow.search import VectorIndex


def find_mismatched_texts(
    reviews: DataFrame,
    vectors: DataFrame,
    entries: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return texts whose latest reviews contradict the catalog, with their current match, if any.

    `finding` is 'false_hit' if the match was rejected, or 'missed_hit' if there is no match although
    a reviewer accepted an entry. `confirmed` is the nearest accepted entry, regardless of distance.
    """
    latest_verdict = max_by("same_product", struct("review_time", "review_id")).alias(
        "verdict"
    )
    verdicts = (
        reviews.dropna(subset=["same_product"])
        .groupBy("raw_item", "entry_id")
        .agg(latest_verdict)
    )
    targets = entries.select(
        "entry_id", "processed_item_name", col("embedding").alias("target")
    )
    reviewed = skew_safe_join(
        skew_safe_join(verdicts, vectors, "raw_item"), targets, "entry_id"
    )
    entry = struct(
        distance(col("embedding"), col("target")), "entry_id", "processed_item_name"
    )
    reviewed = materialize(
        reviewed.select("raw_item", "entry_id", "verdict", entry.alias("entry"))
    )

    texts = reviewed.groupBy("raw_item").agg(
        F.min(when(col("verdict"), col("entry"))).alias("confirmed")
    )
    index = VectorIndex(entries.select("entry_id", "embedding"))
    matches = index.nearest(
        vectors.join(texts, "raw_item"), "raw_item", threshold_to_distance(threshold)
    )
    is_missed_hit = col("entry_id").isNull() & col("confirmed").isNotNull()
    return (
        matches.join(reviewed.drop("entry"), ["raw_item", "entry_id"], "left")
        .withColumn(
            "finding",
            when(~col("verdict"), "false_hit").when(is_missed_hit, "missed_hit"),
        )
        .dropna(subset=["finding"])
        .drop("verdict")
    )


def build_correction_entries(
    mismatched: DataFrame, standardizer: Standardizer, first_id: int
) -> DataFrame:
    """Create one entry per text, using its confirmed entry's name or falling back to the standardizer."""
    standardized = standardize_texts(
        mismatched.filter(col("confirmed").isNull()).select("raw_item"), standardizer
    )
    named = mismatched.drop("entry_id").join(standardized, "raw_item", "left")
    numbered = number_rows(named, ["raw_item"], "entry_id", first_id)
    return numbered.select(
        "entry_id",
        col("raw_item").alias("raw_item_name"),
        coalesce("confirmed.processed_item_name", "processed_item").alias(
            "processed_item_name"
        ),
        "finding",
        col("confirmed.entry_id").alias("named_after_id"),
        "embedding",
    )
