"""Information-theoretic PII sanitisation, based on Sánchez and Batet (2016).

The protected entities are the identifiers found in the corpus. Redacting one is not enough if a
correlated term, such as a surname, allows re-identification. With probabilities estimated as
fractions of all documents, an entity `e` has information content `-log p(e)`, and a term `t` reveals
the pointwise mutual information (PMI) `log(p(e, t) / (p(e) p(t)))`. The ratio of PMI to information
content is the term's *disclosure*: 0 if the term is independent of the entity, and 1 if it never
occurs without it. Co-occurrence is counted per document, regardless of distance within the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    format_string,
    inline,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    repeat,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from itemflow.llm.documents import annotate_documents
from itemflow.llm.expressions import let, null_to_empty, make_struct
from itemflow.llm.identifiers import DETECTORS, Detector, find_identifiers
from itemflow.llm.spans import find_spans, replace_spans
from itemflow.operators.joins import skew_safe_join, salted_join
from itemflow.runtime import materialize, materialize_and_coalesce

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class RedactionPolicy:
    """Detectors and thresholds that control redaction.

    - `max_disclosure`: terms whose disclosure for any entity exceeds this threshold are redacted.
    - `min_texts`: minimum number of distinct texts in which a term and an entity must co-occur. Even one
      is a risk: a term that appears nowhere else lets anyone with the corpus re-identify the entity.
    - `stem_length`: terms are generalised to a prefix of this length followed by an asterisk.
    - `min_texts_everywhere`: with at least this many co-occurrences in distinct texts, a term is also redacted
      in documents without identifiers. A value of 1 includes rare words that co-occurred once by chance.
    """

    max_disclosure: float = 0.9
    min_texts: int = 1
    stem_length: int = 3
    detectors: Sequence[Detector] = DETECTORS
    min_texts_everywhere: int = 2


def sanitise(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy(), name: str = "pii"
) -> DataFrame:
    """Add a struct with the sanitised `text` and its `spans` (`kind`, `start`, `end` and `replacement`).

    Each identifier is replaced with its kind, such as `[email]`. In documents that contain an
    identifier, each sensitive term (kind `term`) is generalised to its stem, or removed if the stem
    also discloses too much. This extends to all other documents if the term discloses an entity it
    co-occurs with in at least `min_texts_everywhere` texts. Spans are sorted by start offset, then by
    detector order. Offsets are in code points of the original text.

    Null text stays null and has no spans. Document ids are ignored. Duplicate texts all count towards
    the probabilities, but only once towards the minimum text counts. Texts may be any length. Empty
    input produces empty output.
    """
    entity_texts = _find_texts_with_entities(docs, policy)
    identifiers = entity_texts.select("key", inline("mentions"))
    identifiers = identifiers.withColumn("replacement", format_string("[%s]", "kind"))
    replacements = materialize_and_coalesce(
        _build_replacements(
            _compute_entity_term_associations(
                docs, entity_texts, policy, policy.max_disclosure
            ),
            policy,
        )
    )
    global_replacements = materialize_and_coalesce(replacements.filter("everywhere"))
    term_only_texts = _find_term_only_texts(global_replacements, docs, entity_texts)
    term_spans = _find_term_occurrences(replacements, entity_texts).union(
        _find_term_occurrences(global_replacements, term_only_texts)
    )
    term_spans = term_spans.withColumns(
        {"rank": lit(len(policy.detectors)), "kind": lit("term")}
    )

    span = struct("start", "rank", "end", "kind", "replacement").alias("span")
    spans = identifiers.select("key", span).union(term_spans.select("key", span))
    sorted_spans = transform(
        sort_array(collect_list("span")), lambda span: span.dropFields("rank")
    )
    annotations = spans.groupBy("key").agg(sorted_spans.alias("spans"))

    def redact(annotation: Column) -> Column:
        text = replace_spans(
            col("text"), annotation.spans, lambda span, _: span.replacement
        )
        return make_struct(text=text, spans=coalesce(annotation.spans, array()))

    return annotate_documents(docs, _text_key(), annotations, name, redact)


def compute_term_disclosure(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the maximum `disclosure` of each lowercased `term` or stem that co-occurs with an entity."""
    associations = _compute_entity_term_associations(
        docs, _find_texts_with_entities(docs, policy), policy
    )
    return associations.groupBy("term").agg(F.max("disclosure").alias("disclosure"))


def _text_key() -> Column:
    return unhex(sha2(null_to_empty("text"), 256))


def _scan_entities(policy: RedactionPolicy) -> Column:
    """Return a struct of entity `mentions` and the `masked` text, with mentions replaced by equal-length spaces."""
    text = null_to_empty("text")

    def mask_mentions(mentions: Column) -> Column:
        masked = replace_spans(
            text, mentions, lambda _, length: repeat(lit(" "), length)
        )
        return make_struct(mentions=mentions, masked=masked)

    return let(find_identifiers(text, policy.detectors), mask_mentions)


def _find_texts_with_entities(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the scan result and document count for each distinct text that mentions an entity."""
    scan_with_mentions = F.filter(
        array(_scan_entities(policy)), lambda scan: size(scan.mentions) > 0
    )
    scans = docs.select("text", explode(scan_with_mentions).alias("scan")).select(
        _text_key().alias("key"), "scan"
    )
    texts = scans.groupBy("key").agg(
        count("*").alias("n_docs"), any_value("scan").alias("scan")
    )
    return materialize(texts.select("key", "n_docs", "scan.*"))


def _stem(term: Column, policy: RedactionPolicy) -> Column:
    return concat(substring(term, 1, policy.stem_length), lit("*"))


def _terms(text: Column) -> Column:
    return transform(
        array_distinct(regexp_extract_all(text, lit(TERM_PATTERN), 0)),
        lambda term: lower(term),
    )


def _terms_and_stems(text: Column, policy: RedactionPolicy) -> Column:
    return let(
        _terms(text),
        lambda terms: array_union(
            terms, transform(terms, lambda term: _stem(term, policy))
        ),
    )


def _find_term_only_texts(
    terms: DataFrame, docs: DataFrame, entity_texts: DataFrame
) -> DataFrame:
    """Return the distinct texts that contain one of `terms` but no entity, so `masked` is the original text."""
    texts = docs.select(_text_key().alias("key"), col("text").alias("masked"))
    text_terms = texts.select("key", explode(_terms(col("masked"))).alias("term"))
    matching_keys = (
        skew_safe_join(text_terms, terms, "term", "left_semi").select("key").distinct()
    )
    term_only_keys = matching_keys.join(
        entity_texts.select("key").hint("merge"), "key", "left_anti"
    )
    return skew_safe_join(texts, term_only_keys, "key", "left_semi").dropDuplicates(
        ["key"]
    )


def _find_term_occurrences(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `terms` to each of their occurrences in `texts`, adding the text `key`, `start` and `end`."""
    term_spans = texts.select("key", inline(find_spans(col("masked"), TERM_PATTERN)))
    return skew_safe_join(term_spans.withColumn("term", lower("value")), terms, "term")


def _entities_by_text(entity_texts: DataFrame) -> DataFrame:
    """Return each text's `entities`, each with its document frequency `n_entity`.

    Entities that occur in exactly the same texts have identical counts, so only one representative is kept.
    """
    entity_hashes = transform(
        "mentions", lambda mention: xxhash64(mention.kind, lower(mention.value))
    )
    occurrences = entity_texts.select(
        "key", "n_docs", explode(array_distinct(entity_hashes)).alias("entity")
    )
    text_set_hash = array(*(bit_xor(xxhash64(lit(seed), "key")) for seed in range(2)))
    entity_counts = occurrences.groupBy("entity").agg(
        F.sum("n_docs").alias("n_entity"), text_set_hash.alias("texts")
    )
    representatives = (
        entity_counts.groupBy("texts", "n_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )
    deduplicated = skew_safe_join(occurrences, representatives, "entity")
    return deduplicated.groupBy("key").agg(
        collect_list(struct("entity", "n_entity")).alias("entities")
    )


def _compute_entity_term_associations(
    docs: DataFrame,
    entity_texts: DataFrame,
    policy: RedactionPolicy,
    threshold: float | None = None,
) -> DataFrame:
    """Compute the shared text count `n_texts` and the `disclosure` of each co-occurring entity and `term`.

    If `threshold` is given, only pairs whose disclosure exceeds it are returned.
    """
    n_docs = docs.count()
    corpus_terms = docs.select(
        explode(_terms_and_stems(_scan_entities(policy).masked, policy)).alias("term")
    )
    vocabulary = corpus_terms.groupBy("term").agg(count("*").alias("n_term"))

    def compute_disclosure(n_entity: Column, n_both: Column) -> Column:
        information = log(n_docs / n_entity)
        return try_divide(information + log(n_both / col("n_term")), information)

    def can_exceed_threshold(entity: Column) -> Column:
        # Upper bound: the rarer of the two never occurs without the other. This prunes common terms before pairing.
        return (
            compute_disclosure(entity.n_entity, least(entity.n_entity, "n_term"))
            > threshold
        )

    terms = entity_texts.select(
        "key", "n_docs", explode(_terms_and_stems(col("masked"), policy)).alias("term")
    )
    terms_with_entities = skew_safe_join(
        salted_join(terms, vocabulary, "term"),
        _entities_by_text(entity_texts),
        "key",
        typical_rows=terms,
    )
    candidates = (
        col("entities")
        if threshold is None
        else F.filter("entities", can_exceed_threshold)
    )
    associations = (
        terms_with_entities.select("term", "n_term", "n_docs", inline(candidates))
        .groupBy("entity", "n_entity", "term", "n_term")
        .agg(F.sum("n_docs").alias("n_both"), count("*").alias("n_texts"))
        .filter(col("n_texts") >= policy.min_texts)
        .select(
            "term",
            "n_texts",
            compute_disclosure(col("n_entity"), col("n_both")).alias("disclosure"),
        )
    )
    return (
        associations
        if threshold is None
        else associations.filter(col("disclosure") > threshold)
    )


def _build_replacements(associations: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each sensitive `term`, whether to redact it `everywhere`, and its `replacement` (a safe stem or "")."""
    redact_everywhere = F.max("n_texts") >= policy.min_texts_everywhere
    sensitive_terms = materialize_and_coalesce(
        associations.groupBy("term").agg(redact_everywhere.alias("everywhere"))
    )
    unsafe_stems = sensitive_terms.select(
        col("term").alias("stem"), lit(True).alias("unsafe")
    )
    stemmed = skew_safe_join(
        sensitive_terms.withColumn("stem", _stem(col("term"), policy)),
        unsafe_stems,
        "stem",
        "left",
    )
    can_generalise = col("unsafe").isNull() & (F.length("term") > policy.stem_length)
    return stemmed.select(
        "term",
        "everywhere",
        when(can_generalise, col("stem")).otherwise("").alias("replacement"),
    )
