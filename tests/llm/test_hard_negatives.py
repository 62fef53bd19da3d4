"""The threshold search for hard negatives against scores of all pairs. All vectors are made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnlake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def vectors(n=300, width=8):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (4, width))
    rows = []
    for i in range(n):
        label = int(rng.integers(4))
        rows.append((i, (centres[label] + rng.normal(0, 0.2, width)).astype(np.float32).tolist(), label, "x"))
    rows[20] = (20, rows[21][1], rows[21][2], "x")  # ties
    rows[30] = (30, [0.0] * width, 1, "x")
    odd = [None, [], [0.5, None], [float("nan")] * width, [float("inf")] * width, [0.25]]
    return rows + [(n + i, v, 1, "x") for i, v in enumerate(odd)] + [(n + 10, [0.1] * width, None, "x")]


def brute_force(rows, is_anchor, positives=5, negatives=10):
    use = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
           if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in filter(is_anchor, use):
        score = {i: sum(x * y for x, y in zip(v, use[a][1])) for i, (_, v) in use.items()}
        order = sorted(use, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and use[i][0] == use[a][0]][:positives]:
            near = [i for i in order if use[i][0] != use[a][0] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(near[:negatives])}
    return out


@pytest.mark.parametrize("shard_rows, block_anchors", [(8192, 1024), (70, 11)])
def test_equals_scores_of_all_pairs(spark, monkeypatch, shard_rows, block_anchors):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block_anchors)
    rows = vectors()
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("id") % 5 == 0).collect()
    expected = brute_force(rows, lambda i: i % 5 == 0)
    assert len(got) == len(expected) > 500
    assert {tuple(r) for r in got} == expected


def test_is_whole_when_blocks_and_shards_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 11)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        got = hard_negatives.mine(spark.createDataFrame(vectors(), SCHEMA), F.col("id") % 5 == 0).collect()
    finally:
        spark.conf.set(merging, before)
    assert {tuple(r) for r in got} == brute_force(vectors(), lambda i: i % 5 == 0)


def test_reads_only_the_heads_of_the_lists_when_they_decide(monkeypatch):
    rng = np.random.default_rng(1)
    rows = rng.normal(0, 1, (5000, 3)).round(3) * 1000
    lists, scored = hard_negatives.SortedLists(np.arange(5000), rows), []
    first = hard_negatives.SortedLists._first
    monkeypatch.setattr(lists, "_first", lambda met, *rest: scored.append(met.sum()) or first(met, *rest))
    query = np.array([3.0, -2.0, 1.0])
    [(ids, scores)] = lists.best(query, np.ones(5000, bool), [(-np.inf, np.inf)], 5)
    assert ids.tolist() == np.argsort(-(rows @ query), kind="stable")[:5].tolist()
    assert scored[-1] < 2500


def test_repeated_rows_count_once_and_large_numbers_stay_exact(spark):
    rows = [(i, [v, 1.0], label, "x") for i, v, label in [(0, 2.0**22, 1), (1, 2.0**22, 1), (2, 2.0**21, 2)]]
    frame = spark.createDataFrame(rows + rows, SCHEMA)
    got = hard_negatives.mine(frame, F.col("id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 2**60 + 2**16, 2**59 + 2**16)]


def test_empty_table(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
