"""Classifier that predicts whether a text matches a catalog entry, trained on human reviews."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    avg,
    coalesce,
    col,
    count,
    create_map,
    explode,
    least,
    lit,
    size,
    try_divide,
)

from itemflow.functions.text import words
from itemflow.models import crossfit
from itemflow.operators.joins import skew_safe_join
from itemflow.operators.thresholds import PAIR, reviewed_pairs
from itemflow.runtime import run_concurrently, materialize

FOLDS = 4
N_FEATURES = 4
SCORE_COLUMNS = ("similarity", "score", "predicted")


def train(
    reviews: DataFrame, vectors: DataFrame, entries: DataFrame
) -> tuple[DataFrame, LogisticRegressionModel]:
    """Return out-of-fold scores for reviews of pairs that have vectors, and a model for new pairs."""
    pairs = _with_features(reviewed_pairs(reviews, vectors, entries))
    pairs = materialize(pairs.withColumn("fold", crossfit.assign_fold(FOLDS, *PAIR)))
    # Normalize each labelled pair's total weight to 1 so heavily reviewed pairs don't bias the model.
    votes = create_map(lit(True), "n_same", lit(False), "n_different")
    examples = (
        pairs.select("*", explode(votes).alias("label", "votes"))
        .filter(col("votes") > 0)
        .withColumn("weight", col("votes") / (col("n_same") + col("n_different")))
    )
    fold_models, model = crossfit.cross_fit(
        examples, FOLDS, N_FEATURES, regParam=1e-4, tol=1e-4
    )
    scores = crossfit.score_held_out(pairs, fold_models).select(*PAIR, *SCORE_COLUMNS)
    return (
        skew_safe_join(reviews, scores, PAIR).select(
            "review_id", "same_product", *SCORE_COLUMNS
        ),
        model,
    )


def score_pairs(pairs: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Score pairs that have `raw_item`, the entry's `raw_item_name` and `similarity` columns."""
    return crossfit.score(_with_features(pairs), model)


def quality(scored: DataFrame) -> DataFrame:
    """Return one row comparing the model's out-of-fold ROC AUC with the similarity baseline."""
    labelled = scored.withColumn("label", col("same_product").cast("double")).dropna()

    def compute_auc(score_col: str) -> Column:
        auc = BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
            labelled
        )
        return lit(auc).alias(f"{score_col}_auc")

    return labelled.agg(
        count("*").alias("n_verdicts"),
        avg("label").alias("true_share"),
        avg("score").alias("mean_score"),
        *run_concurrently(scored.sparkSession, compute_auc, ("score", "similarity")),
    )


def _with_features(pairs: DataFrame) -> DataFrame:
    """Add `features`, including word and number overlap since embeddings capture sizes and codes poorly."""
    text_words = words("raw_item")
    entry_words = words("raw_item_name")
    text_numbers, entry_numbers = (
        F.filter(tokens, lambda word: word.rlike("[0-9]"))
        for tokens in (text_words, entry_words)
    )
    features = array(
        col("similarity"),
        _overlap_coefficient(text_words, entry_words),
        _overlap_coefficient(text_numbers, entry_numbers),
        (_overlap_coefficient(text_words, entry_words) == 1).cast("double"),
    )
    return pairs.withColumn("features", array_to_vector(features))


def _overlap_coefficient(left: Column, right: Column) -> Column:
    """Return the intersection size divided by the smaller set's size, or 1 if either set is empty."""
    min_size = least(size(array_distinct(left)), size(array_distinct(right)))
    return coalesce(try_divide(size(array_intersect(left, right)), min_size), lit(1.0))
