"""Tests for row numbering, running aggregates and connected components across partitions."""

import random
from itertools import accumulate

from pyspark.sql.functions import col

from itemflow.operators import sequence
from itemflow.operators.components import connected_components
from tests.support import collect_sorted_tuples

KEYS = sorted(
    [-(2**63), 2**63 - 1, *random.Random(1).sample(range(-(10**15), 10**15), 198)]
)
VALUES = random.Random(2).choices(range(-50, 50), k=200)


def make_shuffled_df(spark):
    rows = [
        (key, value, "hot" if i % 4 else str(i % 3))
        for i, (key, value) in enumerate(zip(KEYS, VALUES))
    ]
    return spark.createDataFrame(
        random.Random(3).sample(rows, 200), "key long, value long, kind string"
    )


def collect_last_column(df):
    return [row[-1] for row in collect_sorted_tuples(df)]


def test_row_numbers_are_consecutive(spark, either_path):
    assert collect_last_column(
        sequence.number_rows(make_shuffled_df(spark), ["key"], "n", 5)
    ) == list(range(5, 205))


def test_numbers_rows_within_group_spanning_partitions(spark, either_path):
    result = collect_sorted_tuples(
        sequence.number_rows_within_group(make_shuffled_df(spark), "kind", ["key"], "n")
    )
    kinds = [row[2] for row in result]
    assert [row[3] for row in result] == [
        kinds[:i].count(kind) for i, kind in enumerate(kinds)
    ]


def test_running_total_and_running_max(spark, either_path):
    df = make_shuffled_df(spark)
    value_col = col("value")
    totals_df = sequence.running_total(df, ["key"], value_col, "total", 7)
    assert collect_last_column(totals_df) == list(accumulate(VALUES, initial=7))[1:]
    running_max_df = sequence.running_max_before(df, ["key"], value_col, "highest")
    assert collect_last_column(running_max_df) == [None, *accumulate(VALUES[:-1], max)]


def test_connected_components_on_chain_and_star_graphs(spark, like_a_cluster):
    chain = random.Random(4).sample(range(1, 400), 399)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (-5, -5),
    ]
    roots = dict(
        collect_sorted_tuples(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
    )
    assert roots == dict.fromkeys(range(2, 400), 1) | dict.fromkeys(
        [*range(1001, 1200), 2000], 1000
    )
