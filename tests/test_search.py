"""Test similarity joins against a brute-force pairwise search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from itemflow.functions.vectors import threshold_to_distance
from itemflow.runtime import BLOCK_BYTES, BROADCAST_BYTES
from itemflow.search import VectorIndex, cells, rules, training
from itemflow.search.block import IndexBlock
from tests.brute_force import squared_distances
from tests.support import session_settings, collect_sorted_tuples

NUMBERS = st.one_of(
    st.sampled_from([0.0, -0.0, 0.0625, 0.25, 0.5, 1.0, 4096.0, 4096.25]),
    st.floats(width=32, allow_nan=False, allow_infinity=False),
    st.floats(-1, 1, width=32),
)
MATRICES = arrays(
    np.float32, st.tuples(st.integers(1, 12), st.just(3)), elements=NUMBERS
)


def to_embedding_table(id_col, matrix):
    return pa.table({id_col: range(len(matrix)), "embedding": list(matrix)})


def expected_matches(query, entries, limit, kind):
    distances = squared_distances(query.astype(np.float64), entries.astype(np.float64))
    match_ids = [
        entry_id for entry_id in range(len(entries)) if distances[entry_id] <= limit
    ]
    if kind == "oldest":
        match_ids = match_ids[:1]
    elif kind == "improving":
        match_ids = [
            entry_id
            for entry_id in match_ids
            if (distances[entry_id] < distances[:entry_id]).all()
        ]
    elif kind != "all":
        match_ids = sorted(match_ids, key=lambda entry_id: distances[entry_id])[:kind]
    return [(entry_id, distances[entry_id]) for entry_id in match_ids]


def get_block_matches(queries, entries, limit, kind):
    rules_by_kind = {
        "oldest": rules.OLDEST,
        "improving": rules.RUNNING_BEST,
        "all": rules.BEST_PER_AGE,
    }
    block = IndexBlock(
        to_embedding_table("id", entries)[::-1],
        "id",
        rules_by_kind.get(kind) or rules.nearest(kind),
    )
    matches = [[] for _ in queries]
    for batch in block.search(queries, np.full(len(queries), limit)):
        for query_idx, entry_idx, distance in zip(*batch):
            matches[query_idx].append(
                (block.payload["id"][entry_idx].as_py(), distance)
            )
    return matches


@pytest.mark.parametrize("kind", [1, 3, "oldest", "improving", "all"])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    queries=MATRICES,
    entries=MATRICES,
    limit=st.sampled_from([0.0, 0.0625, 0.111111, math.inf]),
)
def test_block_search_is_exact_for_any_magnitude(kind, queries, entries, limit):
    expected = [expected_matches(query, entries, limit, kind) for query in queries]
    assert get_block_matches(queries, entries, limit, kind) == expected


def make_clustered_vectors(seed, count):
    """Generate clustered vectors, with every third one an exact duplicate of the first centroid."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(12, 16))
    matrix = centroids[rng.integers(12, size=count)] + rng.normal(0, 0.07, (count, 16))
    matrix[::3] = centroids[0]
    return matrix.astype(np.float32)


@pytest.mark.parametrize(
    "kind, limit", [(1, math.inf), (5, math.inf), ("improving", 0.11)]
)
def test_block_search_is_exact_across_tiles(kind, limit):
    queries = make_clustered_vectors(1, 600)
    entries = make_clustered_vectors(2, 7000)
    expected = [expected_matches(query, entries, limit, kind) for query in queries]
    assert get_block_matches(queries, entries, limit, kind) == expected


@pytest.mark.parametrize("dimension", [8, 64])
def test_approximate_search_recall_near_distance_limit_on_unclustered_vectors(
    dimension,
):
    directions = np.random.default_rng(0).normal(size=(51_500, dimension))
    directions = (
        directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(np.float32)
    entries = directions[:50_000]
    queries = directions[:1500] + 0.332 * directions[50_000:]

    def count(approximate):
        block = IndexBlock(
            to_embedding_table("id", entries), "id", rules.BEST_PER_AGE, approximate
        )
        return sum(
            len(query_indices)
            for query_indices, _, _ in block.search(queries, np.full(1500, 0.111111))
        )

    assert 0.97 <= count(approximate=True) / count(approximate=False) < 1


def test_all_join_types_match_brute_force(spark, either_path):
    queries = make_clustered_vectors(1, 150)
    entries = make_clustered_vectors(2, 400)
    limit = threshold_to_distance(0.9)
    queries[1] += 50
    index = VectorIndex(spark.createDataFrame(to_embedding_table("entry_id", entries)))
    queries_df = spark.createDataFrame(to_embedding_table("query", queries))

    def check(result_df, kind, max_distance, outer=False):
        expected = []
        for query_id, query in enumerate(queries):
            matches = (
                expected_matches(query, entries, max_distance, kind)
                or [(None, None)] * outer
            )
            expected += [(query_id, *match) for match in matches]
        actual = result_df.select("query", "entry_id", "distance").collect()
        assert sorted(map(tuple, actual)) == sorted(expected)

    check(index.nearest(queries_df, "query"), 1, math.inf)
    check(index.nearest(queries_df, "query", limit), 1, limit, outer=True)
    check(index.oldest(queries_df, "query", limit), "oldest", limit, outer=True)
    check(index.top(queries_df, "query", 5), 5, math.inf)
    check(index.within(queries_df, limit), "all", limit)


def test_approximate_results_match_with_and_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(cells, "PROBED_CELLS", 2)
    points = np.random.default_rng(0).normal(0, 0.16, (3000, 8)).astype(np.float32)
    entries_df = spark.createDataFrame(to_embedding_table("entry_id", points[:2500]))
    queries_df = spark.createDataFrame(to_embedding_table("query", points[2500:]))

    def run_searches(index):
        return collect_sorted_tuples(
            index.within(queries_df, 0.1)
        ), collect_sorted_tuples(
            index.nearest(queries_df, "query", 0.1).drop("embedding")
        )

    index = VectorIndex(entries_df, approximate=True)
    with session_settings(spark, {BROADCAST_BYTES: "0", BLOCK_BYTES: "20000"}):
        sharded_results = run_searches(
            VectorIndex(entries_df.repartition(3), approximate=True, resident=True)
        )
    assert sharded_results == run_searches(index)
    assert all(
        approximate != exact
        for approximate, exact in zip(sharded_results, run_searches(index.exact()))
    )


def test_distributed_centroid_training_matches_local_training(spark, monkeypatch):
    vectors_df = spark.createDataFrame(
        to_embedding_table("entry_id", make_clustered_vectors(1, 2000))
    )
    local_centroids = training.train_centroids(vectors_df, 2000, 30)
    monkeypatch.setattr(training, "LOCAL_SAMPLE_BYTES", 0)
    assert (
        local_centroids.shape == (30, 16)
        and (training.train_centroids(vectors_df, 2000, 30) == local_centroids).all()
    )


@pytest.mark.parametrize("percentage", range(1, 101))
def test_distance_limit_matches_similarity_threshold(percentage):
    limit = threshold_to_distance(percentage / 100)
    assert 1 / (1 + limit) >= percentage / 100 > 1 / (1 + round(limit + 1e-6, 6))


@pytest.mark.parametrize("threshold", [0, -1, 1.01])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError, match="threshold"):
        threshold_to_distance(threshold)


def test_best_per_age_returns_one_match_per_age_for_unsorted_entries():
    entries = pa.table(
        {"age": [2, 1, 1, 0, 2, 2], "embedding": list(np.eye(6, dtype=np.float32))}
    )
    block = IndexBlock(entries, "age", rules.BEST_PER_AGE)
    [(_, entry_indices, _)] = block.search(np.zeros((1, 6), np.float32), np.ones(1))
    assert block.payload["age"].take(entry_indices).to_pylist() == [0, 1, 2]
