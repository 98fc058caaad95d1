"""A local standardizer trained on the catalog's pairs of raw text and standardized name.

The model is a lexicon. For each raw word it stores the probability of being kept in the name, its
normalized spelling (which expands abbreviations and fixes OCR errors), and its average position in
the name. Rare and unseen words fall back on a prior for their word kind. Training and inference use
only joins and aggregations, so the lexicon can scale to any size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    lower,
    max_by,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from itemflow.backends.offline import rule_name
from itemflow.functions.text import shape, words
from itemflow.models.crossfit import SCORE_DECIMALS, assign_fold
from itemflow.operators.joins import skew_safe_join
from itemflow.runtime import materialize

# A phrase starts at a comma, a parenthesis or a code such as `Brand#12`.
PHRASE_START_PATTERN = r"(?U)(?=[,()])|(?<=\s)(?=[^\s#]*+#)"
TOKEN_PATTERN = r"(?U)[^\s,()]+"
# Maximum normalized edit distance for aligning a raw word with a word in the name.
MAX_EDIT_RATIO = 0.5
HELD_OUT_FOLDS = 5


@dataclass(frozen=True)
class NameWriter:
    """Generates standardized names. An instance can be used as the ingestion standardizer.

    Attributes:
        lexicon: The `n_seen` and `n_kept` counts, `spelling` and `position` of each raw `word`.
        habits: The prior for each word `kind`: its mean `keep_rate` and pseudo-count `weight`.
    """

    lexicon: DataFrame
    habits: DataFrame

    @classmethod
    def train(cls, catalog: DataFrame) -> "NameWriter":
        """Train on catalog entries whose standardized name is non-empty and differs from the raw text."""
        counts = materialize(
            _align_words(_get_training_pairs(catalog))
            .groupBy("word", "kind", "spelling")
            .agg(
                count("*").alias("n_seen"),
                count("spelling").alias("n_kept"),
                F.sum("position").alias("positions"),
            )
        )
        totals = [F.sum(name).alias(name) for name in ("n_seen", "n_kept")]
        lexicon = counts.groupBy("word").agg(
            *totals,
            max_by("spelling", struct("n_kept", "spelling")).alias("spelling"),
            try_divide(F.sum("positions"), F.sum("n_kept")).alias("position"),
        )
        return cls(
            lexicon, _fit_beta_priors(counts.groupBy("kind", "word").agg(*totals))
        )

    def write_names(self, texts: DataFrame) -> DataFrame:
        """Generate a `processed_item` and `confidence` for each distinct `raw_item`.

        Word order is preserved within a phrase, and phrases are sorted by their words' learned
        positions. If no word is kept, the text is returned unchanged with confidence 0.
        """
        smoothed_kept = zeroifnull("n_kept") + zeroifnull(
            col("weight") * col("keep_rate")
        )
        keep_prob = zeroifnull(
            try_divide(smoothed_kept, zeroifnull("n_seen") + zeroifnull("weight"))
        )
        tokens = _explode_raw_tokens(texts.select("raw_item"), "raw_item")
        phrases = (
            skew_safe_join(
                skew_safe_join(tokens, self.lexicon, "word", "left"),
                self.habits,
                "kind",
                "left",
            )
            .withColumn("text", when(keep_prob >= 0.5, coalesce("spelling", "token")))
            .groupBy("raw_item", "phrase_no")
            .agg(
                _join_words_in_order("place").alias("text"),
                coalesce(F.min("position"), lit(1.0)).alias("position"),
                F.min(greatest(keep_prob, 1 - keep_prob)).alias("confidence"),
            )
        )
        name = _join_words_in_order("position", "phrase_no")
        capitalized = concat(upper(left(name, lit(1))), substr(name, lit(2)))
        confidence = F.round(F.min("confidence"), SCORE_DECIMALS)
        return phrases.groupBy("raw_item").agg(
            when(name != "", capitalized)
            .otherwise(col("raw_item"))
            .alias("processed_item"),
            when(name != "", confidence).otherwise(0.0).alias("confidence"),
        )

    def __call__(self, requests: DataFrame) -> DataFrame:
        request_items = requests.select(
            "request", explode(array_distinct("texts")).alias("raw_item")
        )
        names = self.write_names(request_items.select("raw_item").distinct()).filter(
            "confidence > 0"
        )
        mappings = collect_list(struct("raw_item", "processed_item")).alias("mappings")
        return (
            skew_safe_join(request_items, names, "raw_item")
            .groupBy("request")
            .agg(mappings)
        )


def evaluate_on_holdout(catalog: DataFrame) -> DataFrame:
    """Return one row of holdout metrics (exact match and word F1) for the model and the offline rule."""
    is_held_out = assign_fold(HELD_OUT_FOLDS, "raw_item_name") == 0
    test_pairs = _get_training_pairs(catalog.filter(is_held_out)).withColumnRenamed(
        "raw_item_name", "raw_item"
    )
    writer = NameWriter.train(catalog.filter(~is_held_out))
    names = writer.write_names(test_pairs.select("raw_item").distinct())
    expected = array_distinct(words("processed_item_name"))

    def build_metrics(method: str, name: Column) -> list[Column]:
        predicted = array_distinct(words(name))
        n_shared = size(array_intersect(predicted, expected))
        return [
            avg((predicted == expected).cast("double")).alias(f"{method}_exact"),
            avg(try_divide(2 * n_shared, size(predicted) + size(expected))).alias(
                f"{method}_word_f1"
            ),
        ]

    return skew_safe_join(test_pairs, names, "raw_item").agg(
        count("*").alias("n_pairs"),
        *build_metrics("model", col("processed_item")),
        *build_metrics("rule", rule_name(col("raw_item"))),
    )


def _get_training_pairs(catalog: DataFrame) -> DataFrame:
    raw = col("raw_item_name")
    name = col("processed_item_name")
    return catalog.filter((name != raw) & (name != "")).select(raw, name).distinct()


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def _join_words_in_order(*order_cols: str) -> Column:
    parts = collect_list(when(col("text") != "", struct(*order_cols, "text")))
    return array_join(sort_array(parts)["text"], " ")


def _explode_raw_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per token. `kind` is its shape, prefixed by its phrase marker or `^` for the first token."""
    phrases = split(text_col, PHRASE_START_PATTERN)
    tokens = df.select("*", posexplode(phrases).alias("phrase_no", "phrase")).select(
        "*", posexplode_outer(_tokenize("phrase")).alias("place", "token")
    )
    is_first_token = col("phrase_no") + col("place") == 0
    marker = when(is_first_token, "^").otherwise(regexp_extract("phrase", "[()#]", 0))
    return tokens.withColumns(
        {"word": lower("token"), "kind": concat(marker, shape("token"))}
    )


def _align_words(pairs: DataFrame) -> DataFrame:
    """Return each raw word with its `spelling` and relative `position` in the name, or nulls if unmatched."""
    word = col("word")

    def build_token_struct(token: Column, index: Column) -> Column:
        return struct(
            lower(token).alias("word"),
            when(index == 0, lower(token)).otherwise(token).alias("spelling"),
            ((index + 0.5) / size("name_tokens")).alias("position"),
        )

    def with_cost(candidate: Column) -> Column:
        edit_ratio = levenshtein(word, candidate.word) / greatest(
            length(word), length(candidate.word)
        )
        return struct(edit_ratio.alias("cost"), candidate.alias("match"))

    # Words found only in the name are fuzzy match candidates for raw words with no exact match.
    tokenized = (
        pairs.withColumn("name_tokens", _tokenize("processed_item_name"))
        .select(
            "raw_item_name", transform("name_tokens", build_token_struct).alias("named")
        )
        .withColumn(
            "new_words", array_except("named.word", _tokenize(lower("raw_item_name")))
        )
    )
    candidates = transform(
        "new_words", lambda new_word: with_cost(_lookup_name_token(new_word))
    )
    closest = array_min(F.filter(candidates, lambda x: x.cost <= MAX_EDIT_RATIO))[
        "match"
    ]
    aligned = _explode_raw_tokens(tokenized, "raw_item_name").withColumn(
        "best", coalesce(_lookup_name_token(word), closest)
    )
    return aligned.filter(word.isNotNull()).select(
        "word", "kind", "best.spelling", "best.position"
    )


def _lookup_name_token(word: Column) -> Column:
    return get("named", (array_position("named.word", word) - 1).cast("int"))


def _fit_beta_priors(counts: DataFrame) -> DataFrame:
    """Fit a beta prior per `kind` by the method of moments. Similar keep rates give a stronger prior."""
    n_seen, n_kept = col("n_seen"), col("n_kept")
    keep_rate = avg(n_kept / n_seen)
    # Compare the probability that two occurrences disagree within one word and across the whole kind.
    within_word = avg(try_divide(2 * n_kept * (n_seen - n_kept), n_seen * (n_seen - 1)))
    homogeneity = coalesce(
        try_divide(within_word, 2 * keep_rate * (1 - keep_rate)), lit(0.5)
    )
    clamped = greatest(lit(0.5), least(homogeneity, lit(0.99)))
    return counts.groupBy("kind").agg(
        keep_rate.alias("keep_rate"), (clamped / (1 - clamped)).alias("weight")
    )
