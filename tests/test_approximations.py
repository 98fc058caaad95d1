"""Test that approximate jobs stay within their error bounds and return no false positives."""

import math
from collections import defaultdict

import numpy as np
import pytest

from itemflow.plans import matching, reports
from itemflow.runtime import BROADCAST_BYTES
from tests import brute_force
from tests.brute_force import BruteForceCatalog
from tests.support import (
    collect_dicts,
    session_settings,
    read_stored_rows,
    collect_sorted_tuples,
)


@pytest.fixture(autouse=True)
def never_exhaustive(spark):
    with session_settings(spark, {BROADCAST_BYTES: "0"}):
        yield


def assert_low_error_rate(error_count, total):
    assert error_count <= max(2, 0.05 * total)


def test_approx_nearest_catalog_entry(spark, data_dir):
    vectors = brute_force.load_recorded_vectors(data_dir)
    reference_catalog = BruteForceCatalog.of(data_dir)
    result = collect_sorted_tuples(
        matching.approx_nearest_catalog_entry(spark, data_dir)
    )
    assert [row[0] for row in result] == sorted(vectors)

    index_by_entry_id = {
        entry_id: index for index, (entry_id, _) in enumerate(reference_catalog.labels)
    }
    miss_flags = []
    for text, entry_id, similarity, is_known in result:
        scores = reference_catalog.similarities(vectors[text])
        assert similarity == (
            None if entry_id is None else scores[index_by_entry_id[entry_id]]
        )
        assert is_known == ((similarity or 0) >= 0.9)
        if scores.max(initial=0) >= 0.9:
            miss_flags.append(similarity != scores.max())
    assert_low_error_rate(sum(miss_flags), len(miss_flags))


def test_approx_similar_item_pairs(spark, data_dir):
    vectors = dict(sorted(brute_force.load_recorded_vectors(data_dir).items()))
    true_pairs = set()
    texts = list(vectors)
    matrix = np.array(list(vectors.values()))
    for i, vector in enumerate(matrix):
        scores = 1 / (1 + brute_force.squared_distances(vector, matrix))
        neighbor_indices = [j for j in np.flatnonzero(scores >= 0.9) if j > i]
        true_pairs |= {(texts[i], texts[j], scores[j]) for j in neighbor_indices}

    result = collect_sorted_tuples(matching.approx_similar_item_pairs(spark, data_dir))
    missed_pairs = true_pairs - set(result)
    assert len(result) == len(true_pairs) - len(missed_pairs)
    assert all(similarity < 1 for _, _, similarity in missed_pairs)
    assert_low_error_rate(len(missed_pairs), len(true_pairs))
    assert (
        collect_sorted_tuples(matching.approx_similar_item_pairs(spark, data_dir))
        == result
    )


def replay_resolution(data_dir, result):
    """Validate each row against the catalog as of its file; return flags for redundant entries and suboptimal matches."""
    vectors = brute_force.load_recorded_vectors(data_dir)
    reference_catalog = BruteForceCatalog.of(data_dir)
    rows = iter(result)
    redundant_flags = []
    suboptimal_flags = []
    for items in brute_force.load_valid_files(data_dir, vectors):
        index_by_label = {
            label: index for index, label in enumerate(reference_catalog.labels)
        }
        for item, scores in [
            (item, reference_catalog.similarities(vectors[item["raw_item"]]))
            for item in items
        ]:
            *key, text, name, method, entry_id = next(rows)
            assert (*key, text) == (
                item["file_seq"],
                item["item_pos"],
                item["raw_item"],
            )
            if method == "LLM":
                assert (entry_id, name) == reference_catalog.add(
                    brute_force.rule_name(text), vectors[text]
                )
                redundant_flags.append(scores.max(initial=0) >= 0.9)
            else:
                assert scores[index_by_label[entry_id, name]] >= 0.9
                suboptimal_flags.append(
                    scores[index_by_label[entry_id, name]] < scores.max()
                )
    assert next(rows, None) is None
    return redundant_flags, suboptimal_flags


def test_approx_similarity_quantiles(spark, data_dir):
    reference_catalog = BruteForceCatalog.of(data_dir)
    scores_by_day = defaultdict(dict)
    vectors = brute_force.load_recorded_vectors(data_dir)
    best_scores = {
        text: reference_catalog.similarities(vector).max(initial=0)
        for text, vector in vectors.items()
    }
    for file_seq, item_pos, text, extracted_time in map(
        dict.values, read_stored_rows(data_dir, "extracted_items")
    ):
        if text in best_scores:
            scores_by_day[extracted_time.date()][file_seq, item_pos] = best_scores[text]

    result = collect_sorted_tuples(
        matching.approx_similarity_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in result] == [
        (day, len(scores_by_day[day])) for day in sorted(scores_by_day)
    ]
    for day, count, *estimates in result:
        sorted_scores = sorted(scores_by_day[day].values())
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.1, 0.25, 0.5), estimates):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count) + 1
            assert (
                sorted_scores[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_scores[min(max_rank, count) - 1]
            )


def test_approx_vocabulary_growth(spark, data_dir):
    texts_by_day = defaultdict(set)
    cumulative_texts = set()
    for row in read_stored_rows(data_dir, "extracted_items"):
        texts_by_day[row["extracted_time"].date()].add(row["raw_item"])

    result = collect_dicts(
        reports.approx_vocabulary_growth(spark, data_dir).orderBy("extracted_day")
    )
    assert [row["extracted_day"] for row in result] == sorted(texts_by_day)
    for row in result:
        daily_texts = texts_by_day[row["extracted_day"]]
        cumulative_texts |= daily_texts
        assert_low_error_rate(
            abs(row["texts_today"] - len(daily_texts)), len(daily_texts)
        )
        assert_low_error_rate(
            abs(row["texts_so_far"] - len(cumulative_texts)), len(cumulative_texts)
        )
