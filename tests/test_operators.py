"""Test the generic operators against pure Python reference implementations on skewed data."""

import random
from itertools import groupby

import pytest

from seqledger.functions.sql import nulls_last_sort_keys
from seqledger.operators import graph
from seqledger.operators.picking import get_max_row_per_key, get_min_row_per_key
from seqledger.operators.timeline import Timeline
from seqledger.storage.schema import Schema
from tests.site import rows

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "12",
}


def test_min_and_max_row_per_key_keep_null_keys_and_sort_nulls_last(spark):
    records = [
        ("a", 1, "x"),
        ("a", None, "y"),
        ("a", 2, "z"),
        (None, 3, "p"),
        (None, 4, None),
    ]
    df = Schema("name, size int, note").frame(spark, records)
    sort_keys = nulls_last_sort_keys("size")
    assert rows(get_max_row_per_key(df, ["name"], sort_keys)) == [
        (None, 4, None),
        ("a", None, "y"),
    ]
    assert rows(get_min_row_per_key(df, ["name"], sort_keys)) == [
        (None, 3, "p"),
        ("a", 1, "x"),
    ]


@pytest.mark.parametrize(
    "settings", [{}, MANY_PARTITIONS_CONF], ids=["one segment", "many segments"]
)
def test_timeline_matches_sequential_scan_per_key(spark, configure, settings):
    configure(settings)
    rng = random.Random(0)
    records = [
        (rng.choice("hhhhhhabz"), step, step if rng.random() < 0.04 else None)
        for step in range(300)
    ]
    df = Schema("name, step int, mark int").frame(
        spark, rng.sample(records, len(records))
    )
    timeline = (
        Timeline.of(df, ["name"], ["step"])
        .following("step", "next_step")
        .last_before("mark", "last_mark")
        .count_before("mark IS NULL", "unmarked")
    )
    expected = []
    for _, group in groupby(sorted(records), key=lambda record: record[0]):
        group_rows = list(group)
        for index, record in enumerate(group_rows):
            prior_marks = [
                mark for _, _, mark in group_rows[:index] if mark is not None
            ]
            next_step = (
                group_rows[index + 1][1] if index + 1 < len(group_rows) else None
            )
            expected.append(
                (
                    *record,
                    next_step,
                    prior_marks[-1] if prior_marks else None,
                    index - len(prior_marks),
                )
            )
    assert timeline.placed.where("segment > 0").isEmpty() == (not settings)
    assert rows(timeline.rows) == expected


def test_timeline_forward_fills_each_column_across_segments(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    sparse_exprs = (
        "IF(id % 70 = 5, id, NULL) AS rare",
        "IF(id % 3 = 0, id, NULL) AS common",
    )
    timeline = Timeline.of(
        spark.range(200).selectExpr("'hot' AS k", "id", *sparse_exprs), ["k"], ["id"]
    )
    actual = rows(timeline.latest(["rare", "common"], "latest").rows, "id", "latest.*")
    assert actual == [
        (n, n - (n - 5) % 70 if n >= 5 else None, n - n % 3) for n in range(200)
    ]


def test_timeline_splits_hot_key_across_segments_despite_equal_timestamps(
    spark, configure
):
    configure(MANY_PARTITIONS_CONF)
    df = spark.range(6000).selectExpr("'hot' AS name", "0 AS moment", "id")
    segment_sizes_df = (
        Timeline.of(df, ["name"], ["moment", "id"]).placed.groupBy("segment").count()
    )
    assert max(size for _, size in segment_sizes_df.collect()) < 1000


def test_connected_components_match_label_propagation(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    edges += [(500, leaf) for leaf in range(450, 550)] + [
        (7, 7),
        edges[0],
        edges[1][::-1],
    ]
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components_df = graph.connected_components(
        Schema("a int, b int").frame(spark, edges)
    )
    assert rows(components_df) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_connected_components_converge_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    write_calls, original_write = [], graph.written
    monkeypatch.setattr(
        graph, "written", lambda *args: write_calls.append(1) or original_write(*args)
    )
    chain_df = spark.range(500).selectExpr("id AS a", "id + 1 AS b")
    assert rows(graph.connected_components(chain_df)) == [
        (node, 0) for node in range(1, 501)
    ]
    assert len(write_calls) <= 11


def test_resolve_roots_matches_sequential_traversal(spark):
    rng = random.Random(3)
    targets = {node: rng.randrange(70) for node in range(60)}
    targets |= {node: node + 1 for node in range(100, 140)}
    targets |= {200: 201, 201: 202, 202: 200, 203: 200, 300: 301, 301: 300}

    def find_root(start: int) -> tuple:
        node, hops = start, 0
        while node in targets and hops <= len(targets):
            node, hops = targets[node], hops + 1
        return (start, None, None) if node in targets else (start, node, hops)

    pointers_df = Schema("node int, target int").frame(spark, list(targets.items()))
    assert rows(graph.resolve_roots(pointers_df)) == [
        find_root(node) for node in sorted(targets)
    ]


def test_graph_operators_handle_empty_input(spark):
    assert graph.connected_components(Schema("a, b").frame(spark)).isEmpty()
    assert graph.resolve_roots(Schema("node, target").frame(spark)).isEmpty()
