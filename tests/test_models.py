"""Test the ML jobs for held-out quality, model persistence and reproducibility."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from itemflow.models import line_detector, match_scorer
from itemflow.models.name_writer import NameWriter
from itemflow.plans import learned, replies, replies_sql
from tests import brute_force
from tests.brute_force import BruteForceCatalog
from tests.support import (
    at,
    make_df,
    point,
    run_sql,
    read_stored_rows,
    collect_sorted_tuples,
    write_tables,
)


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def test_learn_catalog_cells(spark, data_dir, tmp_path):
    reference_catalog = BruteForceCatalog.of(data_dir)
    result = collect_sorted_tuples(
        learned.learn_catalog_cells(spark, data_dir, output_dir=tmp_path)
    )
    assert [row[0] for row in result] == [
        entry_id for entry_id, _ in reference_catalog.labels
    ]

    members_by_cell = defaultdict(dict)
    cell_by_vector = {}
    for (entry_id, cell_id, *_), vector in zip(result, reference_catalog.vectors):
        members_by_cell[cell_id][entry_id] = vector
        assert cell_by_vector.setdefault(tuple(vector), cell_id) == cell_id
    centroids = {
        cell_id: np.mean(list(members.values()), axis=0)
        for cell_id, members in members_by_cell.items()
    }
    misassigned_count = 0
    for (_, cell_id, cell_size, centre_distance), vector in zip(
        result, reference_catalog.vectors
    ):
        squared_distances = {
            cell: ((vector - centroid) ** 2).sum()
            for cell, centroid in centroids.items()
        }
        assert (cell_id, cell_size) == (
            min(members_by_cell[cell_id]),
            len(members_by_cell[cell_id]),
        )
        assert centre_distance == pytest.approx(squared_distances[cell_id], rel=1e-9)
        misassigned_count += (
            min(squared_distances.values()) < squared_distances[cell_id]
        )

    max_cells = math.ceil(math.sqrt(len(result)))
    assert misassigned_count <= 0.05 * len(result)
    assert 0.8 * max_cells <= len(members_by_cell) <= max_cells
    saved_centroids = {
        row["cell_id"]: row["centre"]
        for row in read_stored_rows(tmp_path, "cell_centres")
    }
    assert saved_centroids == {
        cell_id: pytest.approx(list(centroid))
        for cell_id, centroid in centroids.items()
    }
    assert len(list(tmp_path.glob("catalog_by_cell.parquet/cell_id=*"))) == len(
        members_by_cell
    )


def test_line_detector_labels_and_scores(spark, data_dir):
    item_names_by_reply = defaultdict(list)
    expected = set()
    for row in run_sql(replies_sql.EXTRACTED_REPLY_ITEMS, data_dir).to_pylist():
        item_names_by_reply[row["reply_id"]].append(row["raw_item"].lower())
    for row in read_stored_rows(data_dir, "extraction_replies"):
        names = item_names_by_reply[row["reply_id"]]
        for line_number, line in enumerate(row["invoice_text"].lower().split("\n")):
            if line:
                label = any(name and name in line for name in names) if names else None
                expected.add((row["reply_id"], line_number, label))

    result = collect_sorted_tuples(learned.learn_item_line_detector(spark, data_dir))
    assert [row[:3] for row in result] == sorted(expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in result
    )


def test_line_detector_meets_f1_threshold_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    result = collect_sorted_tuples(
        learned.learn_item_line_detector(spark, sample_dir, output_dir=tmp_path)
    )
    labels, predictions = np.array(
        [(row[2], row[4]) for row in result if row[2] is not None]
    ).T
    f1 = 2 * (labels & predictions).sum() / (labels.sum() + predictions.sum())
    assert f1 >= 0.95
    assert read_stored_rows(tmp_path, "line_detector_quality")[0][
        "f1"
    ] == pytest.approx(f1)

    model = LogisticRegressionModel.load(f"{tmp_path}/line_detector")
    text = "Acme Trading\n1 Mill Lane\nINVOICE 7\nDate 2024-01-01\n\n3 x Oak chair @ 9.00\nTOTAL 9.00"
    invoices_df = spark.createDataFrame(
        [(1, text)], "file_seq bigint, invoice_text string"
    )
    scored_df = line_detector.score_invoices(invoices_df, "file_seq", model)
    assert [row[1] for row in collect_sorted_tuples(scored_df.filter("predicted"))] == [
        5
    ]


def test_match_scorer_scores_every_review_with_vectors(spark, data_dir):
    vectors = brute_force.load_recorded_vectors(data_dir)
    reference_catalog = BruteForceCatalog.of(data_dir)
    index_by_entry_id = {
        entry_id: index for index, (entry_id, _) in enumerate(reference_catalog.labels)
    }
    expected = [
        (
            review_id,
            label,
            reference_catalog.similarities(vectors[text])[index_by_entry_id[entry_id]],
        )
        for review_id, _, text, entry_id, label in map(
            dict.values, read_stored_rows(data_dir, "match_reviews")
        )
        if text in vectors and entry_id in index_by_entry_id
    ]
    result = collect_sorted_tuples(learned.learn_match_scorer(spark, data_dir))
    assert [row[:2] for row in result] == [row[:2] for row in sorted(expected)]
    assert [row[2] for row in result] == pytest.approx(
        [row[2] for row in sorted(expected)], 1e-12
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in result
    )


def test_match_scorer_meets_baseline_auc_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    result = collect_sorted_tuples(
        learned.learn_match_scorer(spark, sample_dir, output_dir=tmp_path)
    )
    _, labels, similarities, scores, _ = zip(
        *(row for row in result if row[1] is not None)
    )
    assert (
        area_under_curve(scores, labels)
        >= area_under_curve(similarities, labels) - 0.01
    )
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.05)
    [metrics] = read_stored_rows(tmp_path, "match_scorer_quality")
    assert metrics["score_auc"] == pytest.approx(
        area_under_curve(scores, labels), abs=1e-3
    )

    model = LogisticRegressionModel.load(f"{tmp_path}/match_scorer")
    pairs_df = spark.createDataFrame(
        [("Zinc bolt M6", "ZINC BOLT M6", 0.99), ("Oak chair 2m", "Zinc bolt M6", 0.4)],
        "raw_item string, raw_item_name string, similarity double",
    )
    assert [
        row.predicted for row in match_scorer.score_pairs(pairs_df, model).collect()
    ] == [True, False]


def test_pair_labels_do_not_leak_into_own_score(spark, awkward_dir, tmp_path):
    reviews = [
        tuple(row.values()) for row in read_stored_rows(awkward_dir, "match_reviews")
    ]
    tables = {
        name: [tuple(row.values()) for row in read_stored_rows(awkward_dir, name)]
        for name in ("item_vectors", "catalog_entries")
    }
    entry_id, _ = BruteForceCatalog.of(awkward_dir).labels[0]

    def score_with_label(label):
        extra_reviews = [(-i, at(), "zero", entry_id, label) for i in range(1, 100)]
        input_dir = write_tables(
            tmp_path / str(label), match_reviews=reviews + extra_reviews, **tables
        )
        return collect_sorted_tuples(learned.learn_match_scorer(spark, input_dir))[0][3]

    assert score_with_label(True) == score_with_label(False)


def test_local_standardizer_predicts_name_for_every_unseen_text(spark, data_dir):
    texts = {row["raw_item"] for row in read_stored_rows(data_dir, "item_vectors")}
    texts -= {
        row["raw_item_name"] for row in read_stored_rows(data_dir, "catalog_entries")
    }
    result = collect_sorted_tuples(learned.learn_local_standardizer(spark, data_dir))
    assert [row[0] for row in result] == sorted(texts)
    assert all(
        name is not None and 0 <= confidence <= 1 for _, name, confidence in result
    )


def test_local_standardizer_outperforms_rule_baseline_on_held_out_names(
    spark, sample_dir, tmp_path
):
    learned.learn_local_standardizer(spark, sample_dir, output_dir=tmp_path)
    [metrics] = read_stored_rows(tmp_path, "name_writer_quality")
    assert metrics["model_exact"] >= 0.35 > metrics["rule_exact"]
    assert metrics["model_word_f1"] >= metrics["rule_word_f1"] + 0.05


def test_name_writer_can_be_used_as_standardizer(spark, tmp_path):
    training_pairs = [
        ("Acme zinc bolt M6 Brand#1", "Zinc bolt M6"),
        ("Bolt, brass, M8 (Borax) Brand#2", "Brass bolt M8"),
        ("Corex brass wshr M6 Brand#3", "Brass washer M6"),
        ("Failed call Brand#4", "Failed call Brand#4"),
    ]
    entries = [
        (entry_id, *pair, point()) for entry_id, pair in enumerate(training_pairs)
    ]
    model = NameWriter.train(make_df(spark, "catalog_entries", entries))
    raw_items = ["DELTA WSHR, ZINC, M8 BRAND#9", "Unheard", ""]
    input_dir = write_tables(tmp_path, naming_replies=[(1, at(), raw_items, None)])
    result_df = replies.standardize_unknown_items(spark, input_dir, standardizer=model)
    assert [row[3] for row in collect_sorted_tuples(result_df)] == [
        "Zinc washer M8",
        "Unheard",
        "",
    ]


@pytest.mark.parametrize(
    "job",
    [
        learned.learn_catalog_cells,
        learned.learn_item_line_detector,
        learned.learn_match_scorer,
    ],
)
def test_training_job_is_deterministic(spark, sample_dir, job):
    assert collect_sorted_tuples(job(spark, sample_dir)) == collect_sorted_tuples(
        job(spark, sample_dir)
    )
