"""Jobs that train, save and evaluate models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from itemflow.models import line_detector, match_scorer, name_writer
from itemflow.operators.clustering import cluster_into_cells
from itemflow.plans import inputs
from itemflow.runtime import materialize
from itemflow.sources.tables import (
    resolve_output_dir,
    read_catalog,
    read_table,
    save_tables,
)


def learn_catalog_cells(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Cluster the catalog vectors; write `cell_centres` and the partitioned `catalog_by_cell`."""
    output_path = resolve_output_dir(spark, output_dir)
    cells = cluster_into_cells(
        inputs.entries(spark, data_dir), inputs.dimension(spark, data_dir)
    )
    save_tables(spark, output_path, cell_centres=cells.centres)
    writer = cells.entries.hint("rebalance", "cell_id").write.partitionBy("cell_id")
    writer.parquet(f"{output_path}/catalog_by_cell.parquet")
    return cells.entries.select("entry_id", "cell_id", "cell_size", "centre_distance")


def learn_item_line_detector(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier for invoice item lines and return each logged line's held-out score.

    Writes the model to `line_detector` and its precision and recall to `line_detector_quality`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    scored, model = line_detector.train(
        read_table(spark, data_dir, "extraction_replies")
    )
    scored = materialize(scored)
    model.save(f"{output_path}/line_detector")
    save_tables(spark, output_path, line_detector_quality=line_detector.quality(scored))
    return scored


def learn_match_scorer(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a same-product classifier on review labels and return each review's held-out score.

    Writes the model to `match_scorer` and its comparison with the similarity baseline to
    `match_scorer_quality`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    scored, model = match_scorer.train(
        read_table(spark, data_dir, "match_reviews"),
        inputs.vectors(spark, data_dir),
        inputs.entries(spark, data_dir),
    )
    scored = materialize(scored)
    model.save(f"{output_path}/match_scorer")
    save_tables(spark, output_path, match_scorer_quality=match_scorer.quality(scored))
    return scored


def learn_local_standardizer(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a name standardizer on the catalog and apply it to texts not in the catalog.

    Writes the model to `name_lexicon` and `name_habits`, and the held-out accuracy of both the
    model and the rule-based baseline to `name_writer_quality`.
    """
    catalog = read_catalog(spark, data_dir)
    model = name_writer.NameWriter.train(catalog)
    lexicon, habits, _ = save_tables(
        spark,
        output_dir,
        name_lexicon=model.lexicon,
        name_habits=model.habits,
        name_writer_quality=name_writer.evaluate_on_holdout(catalog),
    )
    catalog_texts = catalog.select(col("raw_item_name").alias("raw_item")).distinct()
    unseen_texts = read_table(spark, data_dir, "item_vectors").join(
        catalog_texts, "raw_item", "left_anti"
    )
    return name_writer.NameWriter(lexicon, habits).write_names(unseen_texts)
