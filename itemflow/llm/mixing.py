"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Among all per-document sampling rates that meet each source's target word count and respect the copy
limit, those with the lowest relative entropy to a uniform rate of 1 are
`min(max_copies, exp(tilt * size))`. A source's `tilt` is the Lagrange multiplier of its constraint,
found by Newton's method on the convex dual. Rates therefore deviate most from 1 for long documents.

Rates are rounded to copy counts by Pareto order sampling (Rosén, 1997): documents get a random
priority based on their fractional rate, and receive an extra copy in that order until the target is met.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nullif,
    shiftrightunsigned,
    signum,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from itemflow.functions.names import unique_column_name
from itemflow.llm.documents import annotate_documents, document_key
from itemflow.llm.expressions import let, make_struct, split_words
from itemflow.operators.joins import skew_safe_join
from itemflow.operators.sequence import number_rows, running_total
from itemflow.runtime import materialize_and_coalesce, materialize_with_metrics

Weights = Mapping[str | None, float] | DataFrame

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 200
_SOURCES_PER_TASK = 100_000


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    name: str = "mix",
) -> DataFrame:
    """Add a struct with `size` (word count), `source_size`, the source's `target`, `rate` and `copies`.

    `weights` is a mapping from `source` value to weight, or a DataFrame with `source` and `weight`
    columns. A total of `budget` times the corpus word count is allocated to sources by weight. Each
    target is capped at `max_copies` times the source's size, and the excess is redistributed to the
    other sources. A source's sampled word count is within half a document of its target.

    A null source is treated like any other. Sources without a positive weight, and texts that are
    null or have no words, get zero copies. Duplicate rows are all counted and get the same number of
    copies, so they are rounded as one document. The result is deterministic for the same rows and
    `seed`. Empty input produces empty output.
    """
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    size = F.size(split_words("text")).cast("long")
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), document_key()), 12) + 0.5
    ) / 2**52
    doc_sizes = materialize_and_coalesce(
        docs.select(
            _source_key().alias("key"), size.alias("size"), uniform_draw.alias("draw")
        )
    )
    histogram = materialize_and_coalesce(
        doc_sizes.groupBy("key", "size").agg(F.sum("size").alias("words"))
    )
    sources = _solve_tilts(
        histogram,
        _compute_source_targets(histogram, weights, budget, max_copies),
        max_copies,
    )
    source_params = skew_safe_join(
        sources,
        _compute_priority_cutoffs(doc_sizes, sources, max_copies),
        "key",
        "left",
    )

    def plan_document(source: Column) -> Column:
        def plan_for_size(size: Column) -> Column:
            rate = _sampling_rate(source.tilt, size, max_copies)
            rounds_up = (rate > floor(rate)) & (
                _sampling_priority(rate, uniform_draw) <= source.cutoff
            )
            copies = (floor(rate) + when(rounds_up, 1).otherwise(0)).cast("int")
            return make_struct(
                size=size,
                source_size=source.source_size,
                target=source.target,
                rate=rate,
                copies=copies,
            )

        return let(size, plan_for_size)

    return annotate_documents(docs, _source_key(), source_params, name, plan_document)


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row by the copy count from `plan_mix`, preserving the input columns."""
    mix_column = unique_column_name("mix", docs)
    planned = plan_mix(docs, weights, budget, max_copies, seed, mix_column)
    return planned.withColumn(
        mix_column, explode(array_repeat(lit(True), col(mix_column).copies))
    ).drop(mix_column)


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, in code point order with null last."""
    sources = docs.select("source", _source_key().alias("key")).distinct()
    weight = lit([float(weight) for weight in cycle])[
        (col("rank") % len(cycle)).cast("int")
    ]
    return number_rows(materialize_and_coalesce(sources), ["key"], "rank").select(
        "source", weight.alias("weight")
    )


def _source_key() -> Column:
    """Encode `source` as a non-null string key, with the null source sorting last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))


def _sampling_rate(tilt: Column, size: Column, max_copies: int) -> Column:
    return when(size > 0, least(exp(tilt * size), lit(float(max_copies)))).otherwise(
        0.0
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's size statistics and `target` word count.

    Uses water-filling: the words per unit of weight increase until no further source reaches its cap.
    """
    nonzero_size = nullif(col("size"), lit(0))
    size_stats = histogram.groupBy("key").agg(
        F.sum("words").alias("source_size"),
        F.min(nonzero_size).alias("shortest"),
        avg(nonzero_size).alias("typical"),
        F.max(nonzero_size).alias("longest"),
    )
    positive_weights = weights.filter(col("weight") > 0).groupBy(
        _source_key().alias("key")
    )
    weighted = skew_safe_join(
        size_stats,
        positive_weights.agg(F.max("weight").cast("double").alias("weight")),
        "key",
        "left",
    )
    sources, metrics = materialize_with_metrics(weighted, words=F.sum("source_size"))
    sources = sources.coalesce(metrics["rows"] // _SOURCES_PER_TASK + 1)

    weight = col("weight")
    max_words = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, max_words)), F.sum(when(~is_capped, weight))
        ).first()
        next_estimate = (
            (budget * metrics["words"] - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", least(zeroifnull(weight) * words_per_weight, max_words)
            )
        words_per_weight = next_estimate


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's `tilt`. Each document has one source, so the dual's Hessian is diagonal.

    The gradient and curvature are sums over the size histogram. If a Newton step falls outside the
    interval that brackets the solution, the interval's geometric midpoint is used instead.
    """
    target = col("target")
    tilt = col("tilt")
    size = col("size")
    log_ratio = log(try_divide(target, col("source_size")))
    bounds = log_ratio / col("shortest"), log_ratio / col("longest")
    initial_tilt = (
        when(target <= 0, float("-inf"))
        .when(target >= col("source_size") * max_copies, float("inf"))
        .otherwise(log_ratio / col("typical"))
    )
    initial_state = {
        "tilt": initial_tilt,
        "low": least(*bounds),
        "high": greatest(*bounds),
    }
    columns = ["key", "source_size", "target", *initial_state]
    state, metrics = materialize_with_metrics(
        targets.withColumns(initial_state).select(columns)
    )
    num_partitions = metrics["rows"] // _SOURCES_PER_TASK + 1

    rate = _sampling_rate(tilt, size, max_copies)
    gradient = col("expected") - target
    converged = F.abs(gradient) <= target * _TOLERANCE
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, col("curvature"))
    midpoint = signum(tilt) * sqrt(low * high)
    next_tilt = (
        when(converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise(midpoint)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        moments = (
            skew_safe_join(histogram, state, "key")
            .groupBy(columns)
            .agg(
                F.sum(rate * col("words")).alias("expected"),
                F.sum(when(rate < max_copies, rate * col("words") * size)).alias(
                    "curvature"
                ),
            )
        )
        next_state = moments.withColumns(
            {"tilt": next_tilt, "low": low, "high": high, "settled": converged}
        )
        state, metrics = materialize_with_metrics(
            next_state.coalesce(num_partitions), unsettled=count_if(~col("settled"))
        )
        if not metrics["unsettled"]:
            return state
    raise ArithmeticError(
        f"The rates of {metrics['unsettled']} sources did not converge."
    )


def _sampling_priority(rate: Column, uniform_draw: Column) -> Column:
    """Return the Pareto sampling priority. Lower values are selected first.

    It increases with the odds ratio of the draw to the fractional rate, and is 1 for an integer rate.
    """
    fraction = rate - floor(rate)
    return (
        uniform_draw
        * (1 - fraction)
        / (uniform_draw * (1 - fraction) + fraction * (1 - uniform_draw))
    )


def _compute_priority_cutoffs(
    doc_sizes: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Compute each source's priority `cutoff` for an extra copy, without loading a whole source into one task."""
    rate = _sampling_rate(col("tilt"), col("size"), max_copies)
    words = col("words")
    by_priority = skew_safe_join(doc_sizes, sources, "key").groupBy(
        "key", "target", _sampling_priority(rate, col("draw")).alias("place")
    )
    by_priority = by_priority.agg(
        F.sum("size").alias("words"), F.sum(floor(rate) * col("size")).alias("certain")
    )
    cumulative = running_total(
        materialize_and_coalesce(by_priority), ["key", "place"], words, "reached"
    )
    # The running total does not reset between sources, so offset each limit by the source's starting total.
    word_limit = F.min(col("reached") - words) + F.max("target") - F.sum("certain")
    with_limit = skew_safe_join(
        cumulative, cumulative.groupBy("key").agg(word_limit.alias("allowance")), "key"
    )
    selected = with_limit.filter(col("reached") - words / 2 <= col("allowance"))
    return selected.groupBy("key").agg(F.max("place").alias("cutoff"))
