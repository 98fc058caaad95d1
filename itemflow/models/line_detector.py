"""Classifier that detects item lines in invoices, trained on the extraction model's replies."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_prepend,
    array_remove,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    exists,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    try_divide,
    when,
)

from itemflow.functions.text import shape
from itemflow.models import crossfit
from itemflow.operators.replies import parse_replies
from itemflow.runtime import materialize

FOLDS = 3
N_FEATURES = 1 << 13
EDGE_LINES = 6
SHAPE_FEATURES = ("own", "above", "below")


def train(extraction_replies: DataFrame) -> tuple[DataFrame, LogisticRegressionModel]:
    """Return non-empty lines with `is_item` and an out-of-fold score, and a model for new invoices.

    A line is labelled as an item if it contains an extracted name, ignoring case. Invalid or empty
    replies are excluded from training; their lines are still scored, with a null `is_item`.
    """
    names = array_distinct(
        array_remove(transform("items", lambda name: lower(name)), "")
    )
    replies = parse_replies(extraction_replies).withColumn(
        "names", when(size("items") > 0, names)
    )
    labels = transform(
        split(lower("invoice_text"), "\n"),
        lambda line: exists("names", lambda name: line.contains(name)),
    )
    lines = _build_line_features(
        replies.withColumn("label", labels), "reply_id", "label"
    )
    lines = materialize(
        lines.withColumn("fold", crossfit.assign_fold(FOLDS, "reply_id"))
    )
    examples = lines.withColumn("weight", lit(1))
    fold_models, model = crossfit.cross_fit(
        examples, FOLDS, N_FEATURES, regParam=1e-3, maxIter=15
    )
    scored = crossfit.score_held_out(lines, fold_models)
    return scored.withColumnRenamed("label", "is_item"), model


def score_invoices(
    invoices: DataFrame, key_col: str, model: LogisticRegressionModel
) -> DataFrame:
    """Score each non-empty line of `invoice_text`, keyed by `key_col` and `line_no`."""
    return crossfit.score(_build_line_features(invoices, key_col), model)


def quality(scored: DataFrame) -> DataFrame:
    """Return one row with the precision, recall and F1 of the out-of-fold predictions."""
    label = col("is_item")
    prediction = col("predicted")
    true_positives = count_if(label & prediction)
    return scored.filter(label.isNotNull()).agg(
        count("*").alias("n_lines"),
        try_divide(true_positives, count_if(prediction)).alias("precision"),
        try_divide(true_positives, count_if(label)).alias("recall"),
        try_divide(2 * true_positives, count_if(prediction) + count_if(label)).alias(
            "f1"
        ),
    )


def _build_line_features(
    invoices: DataFrame, key_col: str, *per_line_cols: str
) -> DataFrame:
    """Build hashed features from each line's first word, shape, adjacent line shapes and position.

    Other words are excluded because a model that relies on them misses unseen products.
    """
    n_lines = size("text")
    neighbours = {
        "above": F.slice(array_prepend("text", ""), 1, n_lines),
        "below": F.slice(array_append("text", ""), 2, n_lines),
    }
    zipped = posexplode(arrays_zip("text", *neighbours, *per_line_cols)).alias(
        "line_no", "line"
    )
    lines = (
        invoices.withColumn("text", split("invoice_text", "\n"))
        .withColumns(neighbours)
        .withColumn("n_lines", n_lines)
        .select(key_col, "n_lines", zipped)
        .select(key_col, "n_lines", "line_no", "line.*")
        .filter(col("text") != "")
        .hint("rebalance")
        .withColumns(
            {
                "own": _line_shape("text"),
                "above": _line_shape("above"),
                "below": _line_shape("below"),
            }
        )
    )
    terms = array(
        *(_feature_term(f"{name} outline", col(name)) for name in SHAPE_FEATURES),
        *(
            _feature_term(f"{name} starts", substring_index(name, " ", 1))
            for name in SHAPE_FEATURES
        ),
        *(
            _feature_term(f"{name} ends", substring_index(name, " ", -1))
            for name in SHAPE_FEATURES
        ),
        _feature_term("first word", lower(regexp_extract("text", r"\p{L}+", 0))),
        _feature_term("top", least("line_no", lit(EDGE_LINES))),
        _feature_term(
            "bottom", least(col("n_lines") - col("line_no"), lit(EDGE_LINES))
        ),
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    line_terms = lines.select(key_col, "line_no", *per_line_cols, terms.alias("terms"))
    return hasher.transform(line_terms).drop("terms")


def _line_shape(line_col: str) -> Column:
    """Return the line's shape with consecutive words collapsed, so item name length has no effect."""
    return regexp_replace(shape(line_col), "a(?: a)++", "a")


def _feature_term(feature_name: str, value: Column) -> Column:
    return concat(lit(f"{feature_name}="), value.cast("string"))
