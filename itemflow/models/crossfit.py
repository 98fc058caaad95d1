"""Cross-fitted logistic regression, with grouped folds to prevent label leakage."""

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit, pmod, xxhash64

from itemflow.runtime import run_concurrently, materialize

# Round scores to hide floating-point noise from nondeterministic summation order.
SCORE_DECIMALS = 4


def assign_fold(n_folds: int, *group_cols: str) -> Column:
    """Assign a fold by hashing `group_cols`, so all rows in a group get the same fold."""
    return pmod(xxhash64(*group_cols), lit(n_folds))


def cross_fit(
    examples: DataFrame, n_folds: int, n_features: int, **hyperparams: float
) -> tuple[list[LogisticRegressionModel], LogisticRegressionModel]:
    """Train one model per held-out `fold`, plus a final model on all folds.

    `examples` must have `fold`, `features`, `weight` and a boolean `label` (null if unknown).
    """
    spark = examples.sparkSession
    # Add an all-zero example per class so training is well defined even if a class is missing.
    prior = spark.range(2, numPartitions=1).select(
        lit(-1).alias("fold"),
        array_to_vector(array_repeat(lit(0.0), n_features)).alias("features"),
        col("id").cast("double").alias("label"),
        lit(1e-3).alias("weight"),
    )
    # Aggregate duplicate examples into one weighted row to speed up each training iteration.
    labelled = (
        examples.filter(col("label").isNotNull())
        .groupBy("fold", "features", col("label").cast("double"))
        .agg(F.sum("weight").alias("weight"))
    )
    training_df = materialize(labelled.unionByName(prior).hint("rebalance"))

    def train(held_out_fold: int) -> LogisticRegressionModel:
        estimator = LogisticRegression(
            weightCol="weight", family="binomial", **hyperparams
        )
        return estimator.fit(training_df.filter(col("fold") != held_out_fold))

    *fold_models, model = run_concurrently(spark, train, range(n_folds + 1))
    return fold_models, model


def score(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace `features` with `score` (the positive class probability) and `predicted`."""
    probability = F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS)
    scored = model.transform(df).select(
        *df.drop("features").columns, probability.alias("score")
    )
    return scored.withColumn("predicted", col("score") >= 0.5)


def score_held_out(
    df: DataFrame, fold_models: list[LogisticRegressionModel]
) -> DataFrame:
    """Return out-of-fold predictions, scoring each `fold` with the model trained without it."""
    scored_folds = (
        score(df.filter(col("fold") == fold), model)
        for fold, model in enumerate(fold_models)
    )
    return reduce(DataFrame.unionByName, scored_folds).drop("fold")
