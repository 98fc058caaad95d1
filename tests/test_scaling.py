"""Scalability tests for skew handling, search cost, memory usage and physical plans."""

import tracemalloc
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from itemflow import runtime
from itemflow.backends.offline import precomputed_embedder, trigram_vectors
from itemflow.operators.joins import prefilter_by_key_bitmap, skew_safe_join
from itemflow.operators.sequence import number_rows
from itemflow.plans import matching, reports
from itemflow.search import VectorIndex, block, cells, rules
from itemflow.search.matrices import to_matrix
from itemflow.search.scan import LIMIT, NEEDS_ROW, SearchScan
from itemflow.search.shards import ROUTE, ShardedIndex, _concat_chunks
from itemflow.sources.tables import Table
from tests.brute_force import squared_distances
from tests.support import at, session_settings, collect_sorted_tuples

NUM_ROWS = 60_000


@pytest.fixture
def many_tasks(spark, like_a_cluster):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    }
    with session_settings(spark, settings):
        yield


def make_skewed_df(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(NUM_ROWS, numPartitions=64).withColumn("key", key)


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_without_skew(spark, many_tasks, how):
    lookup_df = spark.range(0, NUM_ROWS, 2).selectExpr(
        "int(id) AS key", "id + 1 AS value"
    )
    salted_df = skew_safe_join(make_skewed_df(spark), lookup_df, "key", how)
    assert "Broadcast" not in get_executed_plan(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        make_skewed_df(spark).join(lookup_df, "key", how)
    )
    assert largest_partition_fraction(salted_df) < 0.15


def test_lookup_table_is_broadcast_only_within_size_limit(spark):
    lookup_df = spark.range(100).selectExpr("id AS key", "repeat('x', 1000) AS value")
    for limit, expected in ((110_000, True), (90_000, False)):
        with session_settings(spark, {runtime.BROADCAST_BYTES: limit}):
            assert (
                "Broadcast"
                in get_executed_plan(
                    skew_safe_join(make_skewed_df(spark), lookup_df, "key")
                )
            ) == expected


def test_number_rows_spreads_hot_key_across_partitions(spark, many_tasks):
    assert (
        largest_partition_fraction(
            number_rows(make_skewed_df(spark), ["key", "id"], "n")
        )
        < 0.15
    )


def test_hot_vector_is_spread_across_partitions_and_matched_once(spark, many_tasks):
    vectors_df = (
        make_skewed_df(spark)
        .filter("id < 6000")
        .selectExpr("id", "array(float(key), 1F) AS embedding")
    )
    index = VectorIndex(vectors_df.withColumnRenamed("id", "entry_id"))
    matches_df = runtime.materialize(index.improving(vectors_df, 0.1))
    assert collect_sorted_tuples(matches_df) == [
        (i, i if i % 3 else 0, 0.0) for i in range(6000)
    ]
    assert largest_partition_fraction(matches_df) < 0.2


def test_oldest_match_search_scales_linearly_in_dense_cluster(monkeypatch):
    original_compare = block._Sieve.compare
    pair_counts = []

    def compare_spy(self, rows, entries, terms):
        pair_counts.append(len(rows) * len(entries))
        original_compare(self, rows, entries, terms)

    monkeypatch.setattr(block._Sieve, "compare", compare_spy)
    vectors = np.random.default_rng(0).normal(0, 0.01, (16_000, 64)).astype(np.float32)
    index_block = block.IndexBlock(
        pa.table({"id": range(len(vectors)), "embedding": list(vectors)}),
        "id",
        rules.OLDEST,
    )
    match_indices = np.concatenate(
        [
            indices
            for _, indices, _ in index_block.search(
                vectors, np.full(len(vectors), 0.111111)
            )
        ]
    )
    assert match_indices.tolist() == [0] * len(vectors) and sum(
        pair_counts
    ) <= block.INITIAL_CHUNK_SIZE * len(vectors)


@pytest.mark.parametrize(
    "job",
    [
        reports.top_products_by_month,
        reports.product_spelling_variants,
        matching.top_candidates_for_unknowns,
    ],
)
def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, job):
    plan_lines = get_executed_plan(job(spark, sample_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or runtime.get_checkpoint_dir(spark)
    assert checkpoint_dir.removeprefix("file:") in runtime.new_scratch_path(spark)


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def make_random_vectors(id_col, count, dimension=64):
    vectors = (
        np.random.default_rng(0).normal(size=(count, dimension)).astype(np.float32)
    )
    return pa.table({id_col: range(count), "embedding": list(vectors)})


def test_queries_for_single_shard_are_spread_across_tasks(spark):
    vectors = make_random_vectors("query", 50_000)
    queries_df = spark.createDataFrame(vectors)
    entries_df = spark.createDataFrame(vectors[::500]).withColumnRenamed(
        "query", "entry_id"
    )
    with session_settings(
        spark, {runtime.BROADCAST_BYTES: "0", runtime.BLOCK_BYTES: str(64 << 20)}
    ):
        matches = (
            VectorIndex(entries_df)
            .within(queries_df, 0.1)
            .select("query", "entry_id", spark_partition_id())
            .collect()
        )
    assert sorted(row[:2] for row in matches) == [(i, i) for i in range(0, 50_000, 500)]
    assert len({row[2] for row in matches}) >= min(
        3, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("megabytes", [[401], [200, 30], [150, 0, 190, 211]])
def test_task_count_for_few_shards_fits_default_parallelism(megabytes):
    session = Mock(
        conf={"spark.sql.shuffle.partitions": "200"},
        sparkContext=Mock(defaultParallelism=12),
    )
    sharded_index = Mock(_entries=Mock(sparkSession=session), _block_bytes=64 << 20)
    shard_loads = np.array(megabytes) * 10**6
    assert (
        10
        <= np.ceil(
            shard_loads / ShardedIndex._lane_bytes(sharded_index, shard_loads)
        ).sum()
        <= 12
    )


def test_nearby_centroids_get_consecutive_cell_ids():
    cluster_ids = np.arange(60) % 6
    centroids = 10 * np.eye(6)[cluster_ids] + np.random.default_rng(0).normal(
        0, 0.1, (60, 6)
    )
    ordered = cells.order_centroids_by_proximity(centroids)
    assert sorted(ordered.tolist()) == sorted(centroids.tolist())
    assert np.count_nonzero(np.diff(ordered.argmax(axis=1))) == 5


def test_unused_precomputed_vectors_are_filtered_before_shuffle(spark):
    precomputed_df = spark.range(1000).selectExpr(
        "string(id) AS raw_item", "array(double(id)) AS embedding"
    )
    texts_df = spark.createDataFrame(
        [("7",), ("unheard of",), (None,)], "raw_item string"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        embedded_df = precomputed_embedder(precomputed_df, 1).embed(texts_df)
        pre_shuffle_plan = (
            embedded_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("Exchange hashpartitioning")[-1]
        )
        assert collect_sorted_tuples(embedded_df) == [
            ("7", [7.0]),
            ("unheard of", None),
            (None, None),
        ]
    assert "LeftSemi" in pre_shuffle_plan and "Range" in pre_shuffle_plan


def write_small_files(directory, count):
    directory.mkdir()
    for i in range(count):
        (directory / str(i)).write_bytes(b"x")
    return str(directory)


def test_resident_index_fetches_shards_once_per_search(
    spark, like_a_cluster, monkeypatch
):
    original_search, calls = ShardedIndex.search, []
    monkeypatch.setattr(
        ShardedIndex, "search", lambda *args: calls.append(1) or original_search(*args)
    )
    index = VectorIndex(
        spark.createDataFrame(make_random_vectors("entry_id", 100)), resident=True
    )
    matches_df = index.nearest(
        spark.createDataFrame(make_random_vectors("query", 120)), "query", 0.1
    ).select("query", "entry_id")
    assert collect_sorted_tuples(matches_df) == [
        (i, i if i < 100 else None) for i in range(120)
    ]
    assert len(calls) == 1


def test_entries_are_compressed_when_collected_for_broadcast(spark, monkeypatch):
    vectors = trigram_vectors([f"hex bolt {i}" for i in range(2000)])
    entries_df = spark.createDataFrame(
        pa.table({"entry_id": range(2000), "embedding": list(vectors)})
    )
    original_to_arrow = type(entries_df).toArrow
    tables = []
    monkeypatch.setattr(
        type(entries_df),
        "toArrow",
        lambda df: tables.append(original_to_arrow(df)) or tables[-1],
    )
    index = VectorIndex(entries_df)
    assert 0 < sum(table.nbytes for table in tables) < vectors.nbytes / 4
    matches_df = index.nearest(
        entries_df.withColumnRenamed("entry_id", "query"), "query"
    )
    assert collect_sorted_tuples(matches_df.select("query", "distance")) == [
        (i, 0.0) for i in range(2000)
    ]


@pytest.mark.parametrize("heap_mebibytes", [10 << 10, 64 << 10])
def test_block_size_is_capped_at_broadcast_limit_on_large_heap(heap_mebibytes):
    session = Mock(conf={"spark.executor.cores": "4"})
    session.sparkContext._jsc.sc().executorMemory.return_value = heap_mebibytes
    assert runtime.get_size_limit(
        session, runtime.BLOCK_BYTES
    ) == runtime.get_size_limit(session, runtime.BROADCAST_BYTES)


def measure_peak_memory(func):
    """Return the result of `func` and its memory usage: peak Python/NumPy bytes plus Arrow bytes still allocated."""
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        return (
            func(),
            tracemalloc.get_traced_memory()[1]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes,
        )
    finally:
        tracemalloc.stop()


def test_index_block_copies_vectors_at_most_once():
    entries, centroids = block.cluster_locally(make_random_vectors("id", 40_000))
    _, peak_bytes = measure_peak_memory(
        lambda: block.IndexBlock(entries, "id", rules.nearest(1), centres=centroids)
    )
    assert peak_bytes < 1.5 * entries.nbytes


def test_radius_lower_bounds_peak_memory_is_close_to_result_size():
    vectors = np.random.default_rng(0).normal(size=(4000, 8))
    lower_bounds, peak_bytes = measure_peak_memory(
        lambda: cells.compute_radius_lower_bounds(vectors, vectors[:500], np.ones(500))
    )
    assert np.allclose(
        lower_bounds[:, 0], np.linalg.norm(vectors - vectors[0], axis=1) - 1
    )
    assert peak_bytes < 1.5 * lower_bounds.nbytes


def test_unused_vectors_are_filtered_before_shuffle_when_texts_exceed_broadcast_limit(
    spark, like_a_cluster
):
    precomputed_df = spark.range(20_000).selectExpr(
        "string(id) AS raw_item", "array(double(id)) AS embedding"
    )
    texts_df = spark.range(0, 30_000, 100).selectExpr(
        "nullif(string(id), '25000') AS raw_item"
    )
    embedded_df = precomputed_embedder(precomputed_df, 1).embed(texts_df)
    pre_shuffle_plan = (
        embedded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("hashpartitioning(raw_item")[-1]
    )
    assert "LeftSemi" in pre_shuffle_plan and "Range (0, 20000" in pre_shuffle_plan
    assert collect_sorted_tuples(embedded_df) == collect_sorted_tuples(
        texts_df.join(precomputed_df, "raw_item", "left")
    )
    assert (
        200
        <= prefilter_by_key_bitmap(precomputed_df, texts_df, "raw_item").count()
        < 210
    )


def make_overlapping_clusters(id_col, count, seed):
    """Return vectors from ten wide clusters, as a matrix and an Arrow table. Every vector is near most cluster boundaries."""
    centroids = np.random.default_rng(0).normal(0, 0.05, (10, 64))
    rng = np.random.default_rng(seed)
    vectors = (
        centroids[rng.integers(10, size=count)] + rng.normal(0, 0.035, (count, 64))
    ).astype(np.float32)
    return vectors, pa.table({id_col: range(count), "embedding": list(vectors)})


def test_routing_prunes_shards_with_nearby_boundary_but_distant_entries(
    spark, monkeypatch
):
    (entry_vectors, entries), (query_vectors, queries) = make_overlapping_clusters(
        "entry_id", 4000, 1
    ), make_overlapping_clusters("query", 200, 2)
    original_pack_queries = ShardedIndex._pack_queries
    route_counts = []

    def pack_queries_spy(self, routed_df, outer):
        route_counts.append(routed_df.agg(F.sum(F.size(ROUTE))).first()[0])
        return original_pack_queries(self, routed_df, outer)

    monkeypatch.setattr(ShardedIndex, "_pack_queries", pack_queries_spy)
    with session_settings(
        spark,
        {runtime.BROADCAST_BYTES: "0", runtime.BLOCK_BYTES: str(entries.nbytes // 20)},
    ):
        matches_df = VectorIndex(spark.createDataFrame(entries)).within(
            spark.createDataFrame(queries), 0.111111
        )
        pairs = collect_sorted_tuples(matches_df.select("query", "entry_id"))
    within_limit = (
        np.array(
            [
                squared_distances(query, entry_vectors.astype(np.float64))
                for query in query_vectors
            ]
        )
        <= 0.111111
    )
    assert within_limit.any() and pairs == list(zip(*within_limit.nonzero()))
    assert sum(route_counts) < 6 * len(query_vectors)


def test_knn_search_without_distance_limit_prunes_most_clusters(monkeypatch):
    (entry_vectors, entries), (query_vectors, _) = make_overlapping_clusters(
        "id", 4000, 1
    ), make_overlapping_clusters("query", 200, 2)
    original_compare = block._Sieve.compare
    pair_counts = []

    def compare_spy(self, rows, candidates, terms):
        pair_counts.append(len(rows) * len(candidates))
        original_compare(self, rows, candidates, terms)

    monkeypatch.setattr(block._Sieve, "compare", compare_spy)
    result_batches = block.IndexBlock(entries, "id", rules.nearest(5)).search(
        query_vectors, np.full(len(query_vectors), np.inf)
    )
    expected = [
        squared_distances(query, entry_vectors.astype(np.float64)).argsort(
            kind="stable"
        )[:5]
        for query in query_vectors
    ]
    assert (
        np.concatenate([indices for _, indices, _ in result_batches]).tolist()
        == np.concatenate(expected).tolist()
    )
    assert sum(pair_counts) < 0.3 * len(query_vectors) * len(entry_vectors)


@pytest.mark.parametrize("n_cells", [1, 100])
def test_block_search_does_not_copy_vectors(n_cells):
    vectors, entries = make_overlapping_clusters("id", 100_000, 1)
    centroids = vectors[:n_cells].astype(np.float64)
    entries = block.assign_cells(entries, centroids)

    def search():
        index_block = block.IndexBlock(
            entries, "id", rules.nearest(1), centres=centroids
        )
        return list(index_block.search(vectors[:9], np.full(9, np.inf)))

    [(_, match_indices, _)], peak_bytes = measure_peak_memory(search)
    assert (
        match_indices.tolist() == list(range(9)) and peak_bytes < 0.5 * entries.nbytes
    )


def test_concat_chunks_does_not_retain_input_chunks():
    vectors, entries = make_overlapping_clusters("id", 40_000, 1)

    def iter_chunks():
        for batch in entries.to_batches(1000):
            yield pa.ipc.read_record_batch(
                pa.py_buffer(batch.serialize().to_pybytes()), batch.schema
            )

    shard, peak_bytes = measure_peak_memory(lambda: _concat_chunks(iter_chunks()))
    assert (
        shard["id"].equals(entries["id"])
        and (to_matrix(shard["embedding"]) == vectors).all()
    )
    assert peak_bytes < 1.4 * entries.nbytes


def test_search_with_distance_limit_routes_queries_once(
    spark, like_a_cluster, monkeypatch
):
    original_routed, calls = ShardedIndex._routed, []
    monkeypatch.setattr(
        ShardedIndex, "_routed", lambda *args: calls.append(1) or original_routed(*args)
    )
    index = VectorIndex(spark.createDataFrame(make_random_vectors("entry_id", 100)))
    matches_df = index.nearest(
        spark.createDataFrame(make_random_vectors("query", 120)), "query", 0.1
    ).select("query", "entry_id")
    assert collect_sorted_tuples(matches_df) == [
        (i, i if i < 100 else None) for i in range(120)
    ]
    assert len(calls) == 1


def test_search_batch_over_many_cells_holds_one_lower_bound_matrix():
    entries = make_random_vectors("id", block.QUERIES_PER_SEARCH_BATCH, 8)
    vectors = to_matrix(entries["embedding"])
    centroids = vectors[:1000].astype(np.float64)
    index_block = block.IndexBlock(
        block.assign_cells(entries, centroids),
        "id",
        rules.RUNNING_BEST,
        centres=centroids,
    )
    result_batches, peak_bytes = measure_peak_memory(
        lambda: list(index_block.search(vectors, np.zeros(len(vectors))))
    )
    assert np.concatenate(
        [indices for _, indices, _ in result_batches]
    ).tolist() == list(range(len(vectors)))
    assert peak_bytes < 2 * len(vectors) * len(centroids) * centroids.itemsize


@pytest.mark.parametrize("chosen", [None, 1 << 20])
def test_shard_chunks_are_sent_to_python_in_small_arrow_batches(spark, chosen):
    session = spark.newSession()
    session.conf.set(runtime.BROADCAST_BYTES, "0")
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    chunks_df = (
        VectorIndex(session.createDataFrame(make_random_vectors("entry_id", 50_000)))
        ._shards(None)
        ._parcels
    )

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    [max_batch_bytes] = (
        chunks_df.coalesce(1)
        .mapInArrow(get_batch_sizes, "size long")
        .agg(F.max("size"))
        .first()
    )
    assert max_batch_bytes < 1.5 * (chosen or runtime.BATCH_BYTES)


def test_task_memory_stays_below_twice_shard_size_across_query_batches():
    vectors, entries = make_overlapping_clusters("id", 200_000, 1)
    centroids = vectors[:20].astype(np.float64)
    chunks = block.assign_cells(entries, centroids).to_batches(1000)
    queries = pa.record_batch(
        {
            "embedding": list(vectors[:64]),
            LIMIT: np.zeros(64),
            NEEDS_ROW: np.ones(64, bool),
        }
    )

    def search():
        result_batches = SearchScan("id", rules.OLDEST).run(
            _concat_chunks(chunks), centroids, None, [queries] * 10
        )
        return [
            entry_id for batch in result_batches for entry_id in batch["id"].to_pylist()
        ]

    matched_ids, peak_bytes = measure_peak_memory(search)
    assert matched_ids == list(range(64)) * 10 and peak_bytes < 2 * entries.nbytes


@pytest.mark.parametrize(
    "rule", [rules.OLDEST, rules.nearest(1)], ids=["oldest", "nearest"]
)
def test_full_query_batches_use_little_memory_per_entry(rule):
    entries = make_random_vectors("id", 200_000, 8)
    vectors = to_matrix(entries["embedding"])
    centroids = vectors[:20].astype(np.float64)
    query_vectors = vectors[: 2 * block.QUERIES_PER_SEARCH_BATCH]
    index_block = block.IndexBlock(
        block.assign_cells(entries, centroids), "id", rule, centres=centroids
    )
    result_batches, peak_bytes = measure_peak_memory(
        lambda: list(index_block.search(query_vectors, np.zeros(len(query_vectors))))
    )
    assert np.concatenate(
        [indices for _, indices, _ in result_batches]
    ).tolist() == list(range(len(query_vectors)))
    assert peak_bytes < 64 * len(entries)


def test_scan_does_not_copy_payload_columns():
    entries = make_random_vectors("id", 20_000, 8)
    vectors = to_matrix(entries["embedding"])
    names = pa.array([f"{i:01000}" for i in range(len(entries))])
    centroids = vectors[:20].astype(np.float64)
    newest_first = block.assign_cells(
        entries.append_column("name", names), centroids
    ).sort_by([("id", "descending")])
    queries = pa.record_batch(
        {
            "embedding": list(vectors[:9]),
            LIMIT: np.zeros(9),
            NEEDS_ROW: np.ones(9, bool),
        }
    )
    result_batches = SearchScan("id", rules.OLDEST).run(
        newest_first, centroids, None, [queries]
    )
    first_batch, peak_bytes = measure_peak_memory(lambda: next(result_batches))
    assert first_batch["name"].equals(names[:9]) and peak_bytes < 0.5 * names.nbytes
