"""Rule-based quality filtering based on Rae et al. (2021). All threshold rules are evaluated in one projection."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    col,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from itemflow.functions.names import unique_column_name
from itemflow.llm.expressions import (
    WORD_PATTERN,
    indices,
    let,
    null_to_empty,
    make_struct,
    split_lines,
    split_words,
)

REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"
_EDGE_PUNCTUATION = ".,;:!?\"'()"

# The most common function words in each language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it of on that the this to was with".split(),
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
    "es": "al con de del el en es la las lo los no para por que se su un una y".split(),
}

# Maps each ratio to its (numerator, denominator) count fields.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letterless_ratio": ("n_letterless_words", "n_words"),
    "repeat_ratio": ("n_repeat_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNT_FIELDS = sorted({field for pair in RATIOS.values() for field in pair})


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count or ratio, applied to texts with at least `from_words` words."""

    signal: str
    lowest: float = float("-inf")
    highest: float = float("inf")
    from_words: int = 0

    def __post_init__(self):
        if self.signal not in (*COUNT_FIELDS, *RATIOS):
            raise ValueError(f"There is no quality signal named {self.signal!r}.")

    def is_broken(self, signals: Column) -> Column:
        """Return whether the `signals` struct violates this rule, or null if the rule applies to a null signal."""
        return (signals.n_words >= self.from_words) & ~signals[self.signal].between(
            self.lowest, self.highest
        )


# Ratios that are too noisy on short texts are only checked for texts of at least 50 words.
DEFAULT_RULES = (
    QualityRule("n_words", lowest=10),
    QualityRule("repeat_ratio", highest=0.2),
    QualityRule("mean_word_length", lowest=2, highest=12),
    QualityRule("symbol_ratio", highest=0.1),
    QualityRule("capital_ratio", highest=0.5),
    QualityRule("stop_word_ratio", lowest=0.03, from_words=50),
    QualityRule("letterless_ratio", highest=0.2, from_words=50),
    QualityRule("dup_line_ratio", highest=0.4, from_words=50),
    QualityRule("bullet_line_ratio", highest=0.9, from_words=50),
    QualityRule("ellipsis_line_ratio", highest=0.3, from_words=50),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
    name: str = "quality",
) -> DataFrame:
    """Add a struct column with all `COUNT_FIELDS` and `RATIOS`, the `broken_rules` and a `kept` flag.

    Null text is treated as empty. A ratio with a zero denominator is null, and a null signal never
    violates a rule. Stop words from all configured languages are counted; the count is null if a
    `lang` column specifies any other language. Each row is evaluated independently on its full
    text, so ids and duplicate rows do not affect the result.
    """
    language = col("lang").cast("string") if "lang" in docs.columns else lit(None)

    def add_ratios(counts: Column) -> Column:
        ratios = {
            ratio: try_divide(counts[numer], counts[denom])
            for ratio, (numer, denom) in RATIOS.items()
        }
        return make_struct(**{field: counts[field] for field in COUNT_FIELDS}, **ratios)

    def apply_rules(signals: Column) -> Column:
        rule_results = array(
            *(when(rule.is_broken(signals), rule.signal) for rule in rules)
        )
        violations = array_compact(rule_results.cast("array<string>"))
        fields = {signal: signals[signal] for signal in (*COUNT_FIELDS, *RATIOS)}
        return make_struct(
            **fields, broken_rules=violations, kept=size(violations) == 0
        )

    counts = _compute_text_counts(null_to_empty("text"), language, stop_words)
    return docs.withColumn(name, let(let(counts, add_ratios), apply_rules))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving the input schema."""
    quality_col = unique_column_name("quality", docs)
    return (
        assess_quality(docs, rules, stop_words, quality_col)
        .filter(col(quality_col).kept)
        .drop(quality_col)
    )


def _compute_text_counts(
    text: Column, language: Column, stop_words: Mapping[str, Sequence[str]]
) -> Column:
    all_stop_words = sorted({word for words in stop_words.values() for word in words})
    is_supported_language = language.isNull() | language.isin(*stop_words)

    def is_stop_word(word: Column) -> Column:
        return lower(btrim(word, lit(_EDGE_PUNCTUATION))).isin(all_stop_words)

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": regexp_count(text, lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
            "n_stop_words": when(
                is_supported_language, size(F.filter(words, is_stop_word))
            ),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•]\s"))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*+\z"))
            ),
        }
        return make_struct(
            **{name: value.cast("long") for name, value in counts.items()}
        )

    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words. Hashes are only compared within one text, so 64 bits are enough."""

    def hash_windows(hashes: Column) -> Column:
        starts = indices(size(hashes) - (REPEAT_WINDOW - 1))
        return transform(
            starts,
            lambda start: xxhash64(*(hashes[start + i] for i in range(REPEAT_WINDOW))),
        )

    return let(transform(words, lambda word: xxhash64(word)), hash_windows)


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by a window that occurs more than once. Sorting makes duplicate windows adjacent."""

    def count_covered_words(entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == get(entries, i - 1).window) | (
                entry.window == get(entries, i + 1).window
            )

        duplicates = F.filter(entries, is_duplicate)
        positions = transform(
            duplicates,
            lambda entry: sequence(entry.start, entry.start + (REPEAT_WINDOW - 1)),
        )
        return size(array_distinct(flatten(positions)))

    entries = sort_array(
        transform(
            windows, lambda window, start: make_struct(window=window, start=start)
        )
    )
    return when(size(array_distinct(windows)) == size(windows), 0).otherwise(
        let(entries, count_covered_words)
    )
