"""Test the generic operators against brute-force results on skewed data with one hot key."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from millrace.operators import nearest as nearest_module
from millrace.operators import quantiles, running
from millrace.operators.cells import fit_cells, with_cell
from millrace.operators.graph import connected_components, shortest_hops
from millrace.operators.keyed import compare_rows, latest_per_key, lookup_join
from millrace.operators.nearest import find_nearest_neighbours
from millrace.operators.running import Ordering, after, before, with_running_aggregates
from millrace.session import temporary_settings
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)


def generate_skewed_keys(count):
    rng = random.Random(1)
    return [
        rng.choice(["hot", None, f"cold-{rng.randrange(30)}"]) for _ in range(count)
    ]


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    df = spark.range(1000).select((col("id") % 2).alias("key"), "id")
    latest_df = latest_per_key(df, ["key"], ["id"])
    assert collect_sorted_rows(latest_df) == [(0, 998), (1, 999)]
    assert "Partial" in get_physical_plan(latest_df).partition("Exchange")[2]


def test_lookup_join_uses_skew_join_with_aggregated_dimension(spark):
    facts_df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "sha1(string(id)) AS v"
    )
    dimension_df = (
        spark.range(60_000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("detail"))
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, skew_join_settings):
        joined_df = lookup_join(facts_df, dimension_df, "key")
        assert all(row["detail"] == row["key"] for row in joined_df.collect())
        assert "skew=true" in get_physical_plan(joined_df)


def test_compare_rows_is_null_safe(spark):
    old_df = create_df(
        spark, "k int, v string", [(None, "a"), (1, None), (2, None), (3, "c")]
    )
    new_df = create_df(
        spark, "k int, v string", [(None, "a"), (1, None), (2, ""), (4, None)]
    )
    differences = dict(
        collect_sorted_rows(
            compare_rows(old_df, new_df, ["k"], ["v"], nullable_key=True),
            "k",
            "difference",
        )
    )
    assert differences == {None: None, 1: None, 2: "update", 3: "delete", 4: "insert"}


@pytest.mark.parametrize("block_size", [None, 1, 16])
def test_running_aggregates_are_independent_of_block_size(spark, block_size):
    rng = random.Random(2)
    rows = [
        (key, n, rng.choice([None, rng.randrange(-9, 99)]))
        for n, key in enumerate(generate_skewed_keys(300))
    ]
    ordering = Ordering(
        ["key"], ["n"], floor(col("n") / block_size) if block_size else None
    )
    value_col = col("value")
    aggregates = {
        "total": before(F.sum, value_col),
        "peak": before(F.max, value_col),
        "least_ahead": after(F.min, value_col),
    }

    expected = []
    for key, n, current_value in rows:
        preceding = [v for k, m, v in rows if k == key and m < n and v is not None]
        following = [v for k, m, v in rows if k == key and m > n and v is not None]
        expected_aggregates = (
            sum(preceding) if preceding else None,
            max(preceding, default=None),
            min(following, default=None),
        )
        expected.append((key, n, current_value, *expected_aggregates))
    assert_same_rows(
        with_running_aggregates(
            create_df(spark, "key string, n int, value int", rows),
            ordering,
            **aggregates,
        ),
        expected,
    )


def test_ordering_uses_blocks_only_for_data_with_hot_key(spark, monkeypatch):
    df = spark.range(50).withColumn("key", lit(1))
    ordering = Ordering(["key"], ["id"], col("id"))
    assert ordering.fitted_to(df).block is None
    monkeypatch.setattr(running, "HOT_KEY_ROWS", 49)
    assert ordering.fitted_to(df).block is not None


def test_order_statistics_are_exact(spark):
    rng, groups = random.Random(3), defaultdict(list)
    for key in generate_skewed_keys(600):
        groups[key].append(
            rng.choice([0, 5, rng.randrange(-50, 50), rng.randrange(10**12)])
        )
    df = create_df(
        spark,
        "key string, value bigint",
        [(key, v) for key, values in groups.items() for v in values],
    )
    ranked_df = quantiles.with_ranks(
        df.groupBy("key", "value").count(), ["key"], "value", col("count")
    )
    assert_same_rows(
        ranked_df.groupBy("key").agg(
            quantiles.median("value"), quantiles.percentile("value", 95)
        ),
        [
            (
                k,
                float(statistics.median(v)),
                sorted(v)[math.ceil(len(v) * 95 / 100) - 1],
            )
            for k, v in groups.items()
        ],
    )


def compute_hop_distances(start, neighbours):
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            frontier.append(neighbour)
    return distances


def make_edge_case_graph(dense):
    """Return edges for a long path, a star, a cycle, a self-loop and a random subgraph, with shuffled node names."""
    rng = random.Random(4)
    names = [str(number) for number in rng.sample(range(1000), 150)] + [
        "",
        "é",
        "\U0001f600",
        "\uff5e",
    ]
    rng.shuffle(names)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(61, n) for n in range(62, 90)]
        + [(90, 91), (91, 90), (92, 92)]
    )
    edges += [
        (rng.randrange(93, 154), rng.randrange(93, 154))
        for _ in range(200 if dense else 50)
    ]
    return [(names[a], names[b]) for a, b in edges + edges[:5]]


@pytest.mark.parametrize("dense", [False, True])
def test_shortest_hops_match_breadth_first_search(spark, dense):
    edges = make_edge_case_graph(dense)
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    expected = [
        (s, t, hops)
        for s in list(neighbours)
        for t, hops in compute_hop_distances(s, neighbours).items()
        if hops
    ]
    assert_same_rows(
        shortest_hops(create_df(spark, "source string, target string", edges)), expected
    )


@pytest.mark.parametrize("links_per_task", [10, 10_000])
def test_connected_components_match_breadth_first_search(spark, links_per_task):
    edges = make_edge_case_graph(dense=False)
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {node: min(compute_hop_distances(node, neighbours)) for node in neighbours}
    components_df = connected_components(
        create_df(spark, "a string, b string", edges), links_per_task
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize("tiled", [False, True])
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, tiled):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((150, 4))
    vectors[::3] = vectors[0]
    items = [
        (f"item-{n * 7 % 150:03d}", vector.tolist()) for n, vector in enumerate(vectors)
    ]
    queries = [
        (n, n % 5 + 1, vector.tolist())
        for n, vector in enumerate([*rng.standard_normal((11, 4)), vectors[0]])
    ]
    if tiled:
        monkeypatch.setattr(nearest_module, "MAX_BROADCAST_NUMBERS", 20)
        monkeypatch.setattr(nearest_module, "ITEM_TILE_NUMBERS", 200)

    expected = []
    for query_id, k, query in queries:
        cosines = {
            name: np.dot(query, v) / np.linalg.norm(query) / np.linalg.norm(v)
            for name, v in items
        }
        ranked = sorted(
            (abs(round(1 - float(cosine), 9)), name) for name, cosine in cosines.items()
        )
        expected += [
            (query_id, rank, name, distance)
            for rank, (distance, name) in enumerate(ranked[:k], start=1)
        ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        queries_df = create_df(
            spark, "query_id bigint, k int, embedding array<double>", queries
        )
        items_df = create_df(
            spark, "name string, embedding array<double>", items
        ).repartition(3)
        neighbours_df = find_nearest_neighbours(
            queries_df, items_df, ["name"], dimensions=4, max_k=5
        )
        assert ("CoGroups" in get_physical_plan(neighbours_df)) == tiled
        assert_same_rows(neighbours_df, expected)


def test_all_cells_are_populated_when_duplicate_vectors_dominate(spark):
    unique_vectors = np.random.default_rng(6).standard_normal((20, 4)).tolist()
    duplicates_df = spark.range(100, 20_000).select(
        "id", lit([1.0, 0.0, 0.0, 0.0]).alias("embedding")
    )
    vectors_df = duplicates_df.union(
        create_df(
            spark, "id bigint, embedding array<double>", list(enumerate(unique_vectors))
        )
    )
    cells = fit_cells(vectors_df, "id", 8, 4, unsettled_share=0.0)
    assert with_cell(vectors_df, cells).select("cell").distinct().count() == 8
