"""Hard negatives: rows of another label that score almost as high as an anchor's own kind.

The search is Fagin's threshold algorithm. Candidates are dealt into shards. A
shard sorts its rows by every component, and an anchor reads these lists from
the end that its own component's sign favours. Each row met is scored at once
from all its components. What the rows not met yet can still score is bounded
by the values where the reading stands; once the bound falls below the worst
score that is still wanted, the rest of the shard is left alone. The best of
every shard are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm.packed import stored

SHARD_ROWS = 8192
BLOCK_ANCHORS = 1024


class SortedLists:
    """Rows with, for every component, their order by it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple], k: int) -> list[tuple]:
        """(ids, scores) of the first k allowed rows in each window of scores.

        `allowed` marks rows by position. A window is its lowest and highest score.
        Higher scores come first, then smaller ids.
        """
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met, scores = np.zeros(n, bool), np.zeros(n, self.vectors.dtype)
        depth, step = 0, 16
        while True:
            until = min(depth + step, n)
            new = np.zeros(n, bool)
            new[self.lists[n - until : n - depth, up]] = True
            new[self.lists[depth:until, down]] = True
            new &= ~met
            met |= new
            scores[new] = self.vectors[new] @ anchor
            depth, step = until, 2 * step
            done = depth == n or not (up.size or down.size)
            if done:
                met[:] = True  # rows in no list score 0
            found = [self._first(met & allowed, scores, *window, k) for window in windows]
            if not done:
                bound = self.vectors[self.lists[n - depth, up], up] @ anchor[up]
                bound += self.vectors[self.lists[depth - 1, down], down] @ anchor[down]
                wanted = [scores[f[-1]] if len(f) == k else low for f, (low, _) in zip(found, windows)]
                done = all(bound < worst or low > high for worst, (low, high) in zip(wanted, windows))
            if done:
                return [(self.ids[f], scores[f]) for f in found]

    @staticmethod
    def _first(rows: np.ndarray, scores: np.ndarray, low, high, k: int) -> np.ndarray:
        at = np.flatnonzero(rows & (scores >= low) & (scores <= high))
        if len(at) > k:
            at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
        return at[np.argsort(-scores[at], kind="stable")][:k]  # positions follow ids


def matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Lists of whole numbers as rows of equally wide matrices; missing components are 0."""
    arrays = [c.combine_chunks() for c in columns]
    lengths = [np.diff(a.offsets.to_numpy()) for a in arrays]
    width = max(int(n.max(initial=0)) for n in lengths)
    out = [np.zeros((len(n), width), np.int64) for n in lengths]
    for matrix, array, length in zip(out, arrays, lengths):
        matrix[np.arange(width) < length[:, None]] = array.flatten().to_numpy()
    reach = width * np.prod([float(np.abs(m).max(initial=0)) for m in out])
    return [m.astype(float) for m in out] if reach < 2**53 else out  # floats are exact up to there, and faster


def usable(rows: DataFrame, id_col: str, vector_col: str, label: Column, scale: int) -> DataFrame:
    """`id`, `label` and `vector`, its components scaled and rounded down; one row per id."""
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    whole = rows.select(F.col(id_col).alias("id"), F.struct(label.alias("label"), vector.alias("vector")).alias("row"))
    whole = whole.filter(rows[vector_col].isNotNull() & sound & label.isNotNull() & rows[id_col].isNotNull())
    return whole.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def search(anchors: DataFrame, rows: DataFrame, function, schema: str) -> DataFrame:
    """Run `function(anchors, rows)` for every pair of a block of anchors and a shard of rows, of bounded sizes."""
    blocks, shards = anchors.count() // BLOCK_ANCHORS + 1, rows.count() // SHARD_ROWS + 1

    def dealt(frame: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        # Both sides number parts as int: rows of a long and an int key are sent to different tasks.
        part = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own)
        return frame.select("*", part, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    left, right = dealt(anchors, "block", blocks, "shard", shards), dealt(rows, "shard", shards, "block", blocks)
    return left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInArrow(function, schema)


def first_ones(found: DataFrame, keys: list[str], id_col: str, score_col: str, k: int) -> DataFrame:
    """The best k rows per key over all shards, numbered from 1 as `rank`."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score_col), id_col)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label: Column | None = None,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Per anchor and positive, the best-scoring rows of other labels within `low` to `high` percent of its score.

    A score is the inner product with the anchor over components that are scaled
    and rounded down, so it is a whole number; it must fit 64 bits. An anchor's
    positives are the best other rows of its label. Ties go to the smaller id.

    `is_anchor` is a condition on `id`. Rows with a null id, label, vector or
    component, or one that isn't finite, take no part. Of rows with the same id the smallest
    by label and vector counts. Components that shorter vectors lack are 0.
    Anchors without a positive, and positives without a negative, have no rows.
    """
    label = F.col("label") if label is None else label
    rows = stored(usable(rows, id_col, vector_col, label, scale), "vectors")
    anchors = rows.filter(is_anchor)

    def own_kind(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": []}
        queries, vectors = matrices(anchors.column("vector"), rows.column("vector"))
        ids, labels = rows.column("id").to_numpy(), np.array(rows.column("label").to_pylist())
        kinds = np.array(anchors.column("label").to_pylist())
        for kind in np.unique(kinds) if len(labels) else ():
            lists = SortedLists(ids[labels == kind], vectors[labels == kind])
            for i in np.flatnonzero(kinds == kind) if len(lists.ids) else ():
                anchor = anchors.column("id")[int(i)].as_py()
                others = lists.ids != anchor
                for found, scores in lists.best(queries[i], others, [(-np.inf, np.inf)], positives):
                    out["anchor_id"] += [anchor] * len(found)
                    out["positive_id"] += found.tolist()
                    out["positive_score"] += scores.astype(np.int64).tolist()
        return pa.table({n: pa.array(v, pa.int64()) for n, v in out.items()})

    near = search(anchors, rows, own_kind, "anchor_id long, positive_id long, positive_score long")
    near = first_ones(near, ["anchor_id"], "positive_id", "positive_score", positives)
    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")
    )

    def other_kinds(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = {n: [] for n in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")}
        queries, vectors = matrices(anchors.column("vector"), rows.column("vector"))
        lists = SortedLists(rows.column("id").to_numpy(), vectors)
        labels = np.array(rows.column("label").to_pylist())[np.argsort(rows.column("id").to_numpy(), kind="stable")]
        for query, row in zip(queries, anchors.drop_columns("vector").to_pylist() if len(labels) else ()):
            windows = [(-(-low * s // 100), high * s // 100) for s in row["positive_scores"]]
            results = lists.best(query, labels != row["label"], windows, negatives)
            for positive, score, (found, scores) in zip(row["positive_ids"], row["positive_scores"], results):
                out["anchor_id"] += [row["id"]] * len(found)
                out["positive_id"] += [positive] * len(found)
                out["positive_score"] += [score] * len(found)
                out["negative_id"] += found.tolist()
                out["negative_score"] += scores.astype(np.int64).tolist()
        return pa.table({n: pa.array(v, pa.int64()) for n, v in out.items()})

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = search(stored(anchors.join(wanted, "id"), "anchors"), rows, other_kinds, schema)
    ranked = first_ones(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh carries the next label, to test against wrong ones."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(rows, F.col("id") % 100 == 0, label=label)
