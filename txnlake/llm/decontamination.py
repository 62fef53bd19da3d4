"""Finds benchmark passages in a corpus, reworded ones included, by latent semantic retrieval.

Benchmark passages and stretches of documents are TF-IDF vectors over hashed
words, projected on the leading singular directions of the benchmark. These come
from a randomised decomposition whose products are summed over tasks. Stretches
near a passage by cosine are candidates. The directions keep little of a passage
once the benchmark is large, so stretches around enough of a passage's rarest
words are candidates as well. Word sequences then decide.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.packed import stored
from txnlake.llm.text import Texts, split_words, text_slices

FEATURES = 1 << 16
STRETCH = 32  # words compared at a time; stretches overlap by half


def features(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(48)).astype(np.int64)


def document_frequencies(docs: DataFrame, text_col: str) -> np.ndarray:
    """In how many texts each feature occurs, plus the number of texts last; as long as the feature space."""

    def run(batches):
        total = np.zeros(FEATURES + 1, np.int64)
        for texts in text_slices(batches, "text"):
            words = split_words(texts, lower=True)
            pairs = np.unique(words.text << 16 | features(words.keys))
            total[:-1] += np.bincount(pairs & (FEATURES - 1), minlength=FEATURES)
            total[-1] += texts.rows.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(total)], ["at", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "at bigint, n bigint")
    out = np.zeros(FEATURES + 1)
    for row in counted.groupBy("at").agg(F.sum("n").alias("n")).collect():  # bounded by FEATURES
        out[row["at"]] = row["n"]
    return out


def stretches(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges [start, stop) that cover every text with half-overlapping stretches, and their text."""
    n = int(text[-1]) + 1 if len(text) else 0
    length = np.bincount(text, minlength=n)
    step = STRETCH // 2
    count = np.where(length > 0, np.maximum(-(-length // step) - 1, 1), 0)
    owner = np.repeat(np.arange(n), count)
    begin = np.cumsum(length) - length
    start = begin[owner] + step * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
    return start, np.minimum(start + STRETCH, (begin + length)[owner]), owner


class Directions(NamedTuple):
    """Weighted rows of a basis for the features that have one; the first row is zero, for all others."""

    row: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, weight: np.ndarray, used: np.ndarray, rows: np.ndarray) -> Directions:
        row = np.zeros(FEATURES, np.int64)
        row[used] = np.arange(1, len(used) + 1)
        weighted = rows * weight[used, None].astype(np.float32)
        return cls(row, np.concatenate([np.zeros((1, rows.shape[1]), np.float32), weighted]))

    def sums(self, word: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Sum of the rows of each half stretch of words."""
        out = np.zeros((len(start), self.table.shape[1]), np.float32)
        for a in range(0, len(start), 1024):  # few enough for the sums to stay in the processor's cache
            first, last, part = start[a : a + 1024], stop[a : a + 1024], out[a : a + 1024]
            for i in range(STRETCH // 2):
                at = self.row[word[np.minimum(first + i, len(word) - 1)]]
                at[first + i >= last] = 0
                some = np.flatnonzero(at)
                part[some] += self.table[at[some]]
        return out


def vectors(keys, start, stop, weight: np.ndarray, directions: Directions) -> np.ndarray:
    """Unit TF-IDF vectors of stretches of words, projected on the directions."""
    word, half = features(keys), STRETCH // 2
    square = np.concatenate([[0], np.cumsum(weight[word] ** 2)])
    size = np.sqrt(np.maximum(square[stop] - square[start], 1e-12))
    first = directions.sums(word, start, np.minimum(start + half, stop))
    out = first.copy()
    # A stretch's second half is the next one's first, except at the end of a text.
    long = stop > start + half
    followed = np.append(start[1:] == start[:-1] + half, False)[: len(start)] & long
    out[followed] += first[np.flatnonzero(followed) + 1]
    ends = np.flatnonzero(long & ~followed)
    out[ends] += directions.sums(word, start[ends] + half, stop[ends])
    return out / size[:, None].astype(np.float32)


def singular_directions(passages: DataFrame, weight: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors of the passages' TF-IDF matrix, after two power steps.

    Tasks multiply their own rows and Spark adds the products; the driver holds
    `FEATURES` times `rank` numbers. Only rows of features that occur in the
    passages are sent and returned, with the features they belong to.
    """
    used, rows = np.zeros(0, np.int64), np.zeros((0, rank), np.float32)
    for step in range(3):
        shared = passages.sparkSession.sparkContext.broadcast((weight, used, rows))

        def run(batches, first=step == 0):
            weight, used, rows = shared.value
            if first:  # random directions, the same in every task
                used, rows = np.arange(FEATURES), np.random.default_rng(7).standard_normal((FEATURES, rank), np.float32)
            directions = Directions.of(weight, used, rows)
            total = np.zeros((FEATURES, rows.shape[1]), np.float32)
            for texts in text_slices(batches, "text"):
                keys, text = (lambda w: (w.keys, w.text))(split_words(texts, lower=True))
                start, stop, _ = stretches(keys, text)
                seen = vectors(keys, start, stop, weight, directions)
                length = stop - start
                row = np.repeat(np.arange(len(start)), length)
                word = features(keys)[np.repeat(start - np.cumsum(length) + length, length) + np.arange(len(row))]
                np.add.at(total, word, seen[row] * weight[word, None].astype(np.float32))
            used = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), pa.array([r.tobytes() for r in total[used]], pa.binary())], ["at", "row"]
            )

        def add(table: pa.Table) -> pa.Table:
            rows = np.stack([np.frombuffer(x, np.float32) for x in table.column("row").to_pylist()])
            at, which = np.unique(table.column("at").to_numpy(), return_inverse=True)
            total = np.zeros((len(at), rows.shape[1]), np.float32)
            np.add.at(total, which, rows)
            return pa.table({"at": at, "row": pa.array([r.tobytes() for r in total], pa.binary())})

        parts = passages.mapInArrow(run, "at bigint, row binary").withColumn("part", F.col("at") % 64)
        product = np.zeros((FEATURES, max(rows.shape[1], 1)), np.float32)
        for r in parts.groupBy("part").applyInArrow(add, "at bigint, row binary").collect():
            product[r["at"]] = np.frombuffer(r["row"], np.float32)
        shared.destroy()
        used = np.flatnonzero(product.any(1))
        rows = np.linalg.qr(product[used])[0] if len(used) else product[used]
    return used, rows


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence of two word sequences."""
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], (row[:-1] + 1) * (b == word)))
    return int(row[-1])


class RareWords(NamedTuple):
    """The rarest words of every passage: so many that any text with the passage has `least` of them.

    If a text has `share` of a passage's words, it lacks the others at most. Of
    any larger choice of words it therefore has some.
    """

    keys: np.ndarray  # sorted; a word has a row for every passage it was chosen for
    item: np.ndarray
    least: np.ndarray
    length: np.ndarray
    marked: np.ndarray  # features with such a word

    @classmethod
    def of(cls, words: list[np.ndarray], weight: np.ndarray, share: float) -> RareWords:
        length = np.array([len(w) for w in words], np.int64)
        needed = np.maximum(np.ceil(share * length - 1e-9).astype(np.int64), 1)
        least = np.minimum(needed, 1 + needed // 5)  # more leave fewer candidates, but take in common words
        chosen = [
            np.unique(w[np.argsort(-weight[features(w)], kind="stable")[:n]])
            for w, n in zip(words, length - needed + least)
        ]
        keys = np.concatenate([np.zeros(0, np.uint64), *chosen])
        item = np.repeat(np.arange(len(words)), [len(c) for c in chosen])
        sort = np.argsort(keys, kind="stable")
        marked = np.zeros(FEATURES, bool)
        marked[features(keys)] = True
        return cls(keys[sort], item[sort], least, length, marked)

    def near(self, keys, edges, start, stop, text) -> tuple[np.ndarray, np.ndarray]:
        """Stretches, and the passages with enough rare words within a passage's length of them."""
        at = np.flatnonzero(self.marked[features(keys)])
        first, last = np.searchsorted(self.keys, keys[at]), np.searchsorted(self.keys, keys[at], "right")
        n = last - first
        item = self.item[np.repeat(first - np.cumsum(n) + n, n) + np.arange(int(n.sum()))]
        place, size = np.repeat(at, n), len(keys) + 1
        found = np.sort(item * size + place)
        item, place = found // size, found % size
        owner = np.searchsorted(edges, place, "right") - 1
        stretch = np.searchsorted(text, owner) + (place - edges[owner]) // (STRETCH // 2)
        stretch = np.minimum(stretch, np.searchsorted(text, owner, "right") - 1)
        pairs = np.unique(item * (len(start) + 1) + stretch)
        item, stretch = pairs // (len(start) + 1), pairs % (len(start) + 1)
        a = np.maximum(edges[text[stretch]], start[stretch] - self.length[item])
        b = np.minimum(edges[text[stretch] + 1], stop[stretch] + self.length[item])
        enough = np.searchsorted(found, item * size + b) - np.searchsorted(found, item * size + a) >= self.least[item]
        return stretch[enough], item[enough]


class Passages(NamedTuple):
    """What a worker needs to find benchmark passages; bounded by the benchmark."""

    weight: np.ndarray
    used: np.ndarray
    rows: np.ndarray
    wanted: np.ndarray
    owner: np.ndarray
    words: list[np.ndarray]
    ids: list[int]
    rare: RareWords


def passages_in(
    texts: Texts, sought: Passages, directions: Directions, cosine: float, verbatim: float, reworded: float
) -> dict[tuple[int, int], float]:
    """Overlap of every passage found, by the place of the text in `texts` and of the passage."""
    own = split_words(texts, lower=True)
    start, stop, text = stretches(own.keys, own.text)
    edges = np.searchsorted(own.text, np.arange(texts.rows.num_rows + 1))
    step = max(1, (1 << 22) // max(len(sought.wanted), 1))  # stretches compared at a time
    candidates = set(zip(*(x.tolist() for x in sought.rare.near(own.keys, edges, start, stop, text))))
    for i in range(0, len(start), step):
        near = vectors(own.keys, start[i : i + step], stop[i : i + step], sought.weight, directions) @ sought.wanted.T
        at, passage = np.nonzero(near >= cosine)
        candidates.update(zip((i + at).tolist(), sought.owner[passage].tolist()))
    best: dict[tuple[int, int], float] = {}
    for at, item in candidates:
        t, words = int(text[at]), sought.words[item]
        around = own.keys[max(edges[t], start[at] - len(words)) : min(edges[t + 1], stop[at] + len(words))]
        least = min(verbatim, reworded) * len(words)
        if (words[:, None] == around).any(1).sum() < least:  # too few of its words, in whatever order
            continue
        share = common_words(words, around) / len(words)
        answer = words[-max(1, len(words) // 4) :]
        if share >= verbatim or share >= reworded and common_words(answer, around) >= reworded * len(answer):
            best[t, item] = max(share, best.get((t, item), 0))
    return best


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rank: int = 256,
    cosine: float = 0.4,
    verbatim: float = 0.8,
    reworded: float = 0.6,
) -> DataFrame:
    """`doc_id`, `item_id` and `overlap` of every benchmark passage (`item_id`, `text`) found in a text.

    `overlap` is the share of the passage's words that occur in order near the
    candidate stretch. From `verbatim` on, the text holds the passage; from
    `reworded` on, it does if the passage's answer (its last quarter) is there as
    well, by the same share. Null and blank texts and passages match nothing.
    The benchmark is held in every worker, so it must be a set of test items, not
    a corpus.
    """
    spark = docs.sparkSession
    count = document_frequencies(docs, text_col)
    weight = np.log((count[-1] + 1) / (count[:-1] + 1)) + 0.1
    passages = benchmark.select(F.col("item_id").cast("bigint").alias("id"), "text").filter("text is not null")
    used, rows = singular_directions(passages, weight, rank)
    items = [(r["id"], r["text"]) for r in passages.collect()]
    table = pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in items], pa.string())})
    parts = [(x, split_words(x, lower=True)) for x in text_slices([table], "text", 1 << 60)]
    keys, text = (parts[0][1].keys, parts[0][1].text) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    start, stop, owner = stretches(keys, text)
    wanted = vectors(keys, start, stop, weight, Directions.of(weight, used, rows))
    wanted /= np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-6)
    words = np.split(keys, np.searchsorted(text, np.arange(1, len(items)))) if items else []
    rare = RareWords.of(words, weight, min(verbatim, reworded))
    ids = [i for i, _ in items]
    shared = spark.sparkContext.broadcast(Passages(weight, used, rows, wanted, owner, words, ids, rare))

    def run(batches):
        sought = shared.value
        if not len(sought.wanted):
            return
        directions = Directions.of(sought.weight, sought.used, sought.rows)
        for texts in text_slices(batches, "text"):
            ids = texts.rows.column("id").to_pylist()
            best = passages_in(texts, sought, directions, cosine, verbatim, reworded)
            found = [(ids[t], sought.ids[item], share) for (t, item), share in best.items()]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64()))],
                    ["doc_id", "item_id", "overlap"],
                )

    stretched = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return stored(stretched.mapInArrow(run, "doc_id bigint, item_id bigint, overlap double"), "contaminated")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage that a document holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
