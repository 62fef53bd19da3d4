"""Toxicity scores from a support vector machine over a gapped-subsequence string kernel.

Two words are alike if they share subsequences of letters, with less weight the
more the letters are spread out, so `idi.ot` and `idiiot` stay close to `idiot`.
The kernel against a few landmark words (Nyström) turns every word into a short
vector, on which a linear machine is trained. A text is as toxic as its two most
toxic words are on average; one that merely resembles an insult isn't enough.
"""

from __future__ import annotations

import string
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from txnlake.llm.packed import stored
from txnlake.llm.text import BASE, mix, split_words, text_slices

LENGTH = 3  # letters in a subsequence
START = "^^"  # put before a word, so that its beginning counts more
POWER = 4  # of the normalised kernel; sets near matches apart from chance ones
DECAY = 0.5  # weight of each letter that a subsequence spans
INSERTED = dict.fromkeys(map(ord, string.punctuation))  # characters left out of words
LONGEST = 24  # characters compared at a time; longer words are scored in overlapping windows


def encode_words(words: list[str]) -> np.ndarray:
    """Code points of words, one row each, padded with 0."""
    width = max(map(len, words), default=1) or 1
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), -1)


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The kernel of words `a` with words `b`, not normalised; arrays of characters last, 0 for none."""
    a, b = np.moveaxis(a, -1, 0), np.moveaxis(b, -1, 0)
    same = [[((x == y) & (x > 0)) * np.float32(DECAY**2) for y in b] for x in a]
    # before[i][k]: weight of shared subsequences within the first i and k letters, decayed up to there
    before = [[np.float32(1)] * (len(b) + 1)] * (len(a) + 1)
    for _ in range(LENGTH - 1):
        following = [[np.float32(0)] * (len(b) + 1)]
        for i in range(len(a)):
            ending, row = np.float32(0), [np.float32(0)]
            for k in range(len(b)):
                ending = DECAY * ending + same[i][k] * before[i][k]
                row.append(DECAY * following[i][k + 1] + ending)
            following.append(row)
        before = following
    return sum(same[i][k] * before[i][k] for i in range(len(a)) for k in range(len(b)))


def own_kernel(a: np.ndarray) -> np.ndarray:
    """The kernel of every word with itself."""
    return np.maximum(subsequence_kernel(a, a), 1e-12)


def normalised(between: np.ndarray, own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Kernel values as similarities from 0 to 1; chance matches come out near 0."""
    return (between / np.sqrt(own[:, None] * others)) ** POWER


def places(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the letters of every subsequence stand in a word, one row per letter, and the subsequence's weight."""
    at = np.array([*combinations(range(width), LENGTH)], int).reshape(-1, LENGTH).T
    return at, np.float32(DECAY) ** (at[-1] - at[0] + 1).astype(np.float32)


class Subsequences(NamedTuple):
    """All subsequences of some words, so that other words are compared with all of these at once.

    The kernel is a sum over shared subsequences. Most of a word's occur in none
    of these words and cost no more than the lookup that tells.
    """

    letters: np.ndarray  # sorted code points
    steps: list[np.ndarray]  # per letter of a subsequence: the next node by node and letter, 0 for none
    weights: np.ndarray  # of each last node in every word

    @classmethod
    def of(cls, codes: np.ndarray) -> Subsequences:
        letters = np.unique(codes[codes > 0])
        at, decay = places(codes.shape[1])
        word, which = np.nonzero((codes[:, at] > 0).all(1))
        node, steps = np.ones(len(word), int), []
        for row in at:
            letter = np.searchsorted(letters, codes[word, row[which]]) + 1
            known, following = np.unique(node * (len(letters) + 1) + letter, return_inverse=True)
            step = np.zeros((int(node.max(initial=1)) + 1, len(letters) + 1), np.int32)
            step.ravel()[known] = np.arange(1, len(known) + 1)
            node = following + 1
            steps.append(step)
        weights = np.zeros((int(node.max(initial=0)) + 1, len(codes)), np.float32)
        np.add.at(weights, (node, word), decay[which])
        return cls(letters, steps, weights)

    def kernel(self, codes: np.ndarray) -> np.ndarray:
        """The kernel of each word with these words, not normalised; a few words at a time to bound memory."""
        at, decay = places(codes.shape[1])
        letter = np.searchsorted(self.letters, codes)
        letter = np.where(np.append(self.letters, 0)[letter] == codes, letter + 1, 0) * (codes > 0)
        n, out = len(self.weights), np.zeros((len(codes), self.weights.shape[1]), np.float32)
        few = max(1, 500_000 // max(n, at.shape[1]))
        for i in range(0, len(codes), few):
            some = letter[i : i + few].T.astype(np.int32)
            node = np.int32(1)
            for step, row in zip(self.steps, at):
                node = step.ravel()[node * np.int32(step.shape[1]) + some[row]]
            node += np.arange(some.shape[1], dtype=np.int32) * np.int32(n)
            found = np.bincount(node.ravel(), np.repeat(decay, some.shape[1]), some.shape[1] * n)
            out[i : i + few] = found.reshape(-1, n).astype(np.float32) @ self.weights
        return out


class ToxicityModel(NamedTuple):
    """Landmarks, the machine's weights for them, and how its margins become scores."""

    landmarks: Subsequences
    sizes: np.ndarray
    weights: np.ndarray
    bias: float
    middle: float
    scale: float

    @classmethod
    def of(cls, landmarks: list[str]) -> ToxicityModel:
        """A model that isn't trained yet."""
        codes = encode_words(landmarks)
        return cls(Subsequences.of(codes), own_kernel(codes), np.zeros(len(landmarks)), 0.0, 0.0, 1.0)

    def similarities(self, words: list[str]) -> np.ndarray:
        """Normalised kernel of each word with the landmarks, a few words at a time to bound memory."""
        out = np.zeros((len(words), len(self.sizes)), np.float32)
        order = np.argsort([len(w) for w in words], kind="stable")  # alike lengths share little padding
        for i in range(0, len(words), 4000):
            some = order[i : i + 4000]
            codes = encode_words([words[k] for k in some])
            out[some] = normalised(self.landmarks.kernel(codes), own_kernel(codes), self.sizes)
        return out

    def margins(self, words: list[str]) -> np.ndarray:
        """Signed distance of each word from the boundary; positive is toxic."""
        return self.similarities(words) @ self.weights + self.bias


def diverse(words: list[str], most: int, near: float = 0.1) -> list[str]:
    """Up to `most` words that together stand for all, by pivoted Cholesky decomposition of their kernel."""
    codes = encode_words(words)
    own = own_kernel(codes)
    parts = [slice(i, i + 50) for i in range(0, len(words), 50)]  # to bound memory
    grid = [normalised(subsequence_kernel(codes[p, None], codes[None]), own[p], own) for p in parts]
    grid = np.concatenate(grid).astype(float)
    left, rows, chosen = np.diag(grid).copy(), [], []
    while len(chosen) < most and left.max() > near:
        i = int(left.argmax())
        row = (grid[i] - sum(r[i] * r for r in rows)) / np.sqrt(left[i])
        rows.append(row)
        left = left - row * row
        chosen.append(words[i])
    return chosen


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, passes: int = 400) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss; both classes weigh the same."""
    x = np.column_stack([x, np.ones(len(x))])
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w, before = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(weight)[:, None], 2) ** 2 + penalty)
    for i in range(passes):
        ahead = w + (w - before) * i / (i + 3)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        before, w = w, ahead - rate * (penalty * ahead - 2 * x.T @ (weight * y * slack))
    return w


def train(labelled: DataFrame, rows: int = 10_000, landmarks: int = 40, most_words: int = 4000) -> ToxicityModel | None:
    """Learn from `text` and `toxic` (0/1) of up to `rows` labelled texts of each class (lowest hash first).

    Toxic examples are the words, up to `most_words`, that occur in toxic texts
    far more often than chance allows. Harmless ones come from ten times as many
    other words; after a first fit, those nearest to the toxic side are added and
    the machine is fitted again. The score passes 0.5 between the most toxic
    harmless words and the bulk of the toxic ones. None if no toxic word stands out.
    """
    texts = labelled.filter("text is not null and toxic is not null").withColumn("rank", F.xxhash64("text"))
    chosen = None
    for label in (0, 1):
        part = texts.filter(F.col("toxic") == label).orderBy("rank").limit(rows)
        chosen = part if chosen is None else chosen.union(part)
    chosen = stored(chosen.select("toxic", "text"), "labelled")
    n = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return None
    least = max(3, int(np.ceil(-5 / np.log10(n[1] / (n[0] + n[1])))))
    # A word counts once per word before it, so copies of a text add nothing.
    words = chosen.select("toxic", F.split(F.lower("text"), r"[^\p{L}]+").alias("split")).select(
        "toxic",
        F.explode(
            F.arrays_zip(
                F.col("split").alias("word"), F.concat(F.array(F.lit("")), F.col("split")).alias("before")
            )
        ).alias("place"),
    )
    words = words.select("place.word", "place.before", "toxic").groupBy("word", "before").agg(F.max("toxic").alias("toxic"))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("uses"))
    counts = stored(counts.filter(F.length("word").between(LENGTH, LONGEST)), "words")
    suspect = F.col("bad") >= 0.9 * F.col("uses")
    toxic = counts.filter(suspect & (F.col("bad") >= least)).orderBy(F.desc("bad"), "word").limit(most_words)
    other = counts.filter("bad < uses * 0.5").withColumn("rank", F.xxhash64("word"))
    common = other.orderBy(F.desc("uses"), "rank").limit(most_words // 2)
    bad = [r["word"] for r in toxic.collect()]
    good = [r["word"] for r in common.union(other.orderBy("rank").limit(10 * most_words)).collect()]
    good = list(dict.fromkeys(good))
    if not bad or not good:
        return None
    bad, good = ([START + w for w in words] for words in (bad, good))
    marks = [*diverse(bad[:400], landmarks * 4 // 5), *good[: landmarks // 5]]
    model = ToxicityModel.of(marks)
    values, vectors = np.linalg.eigh(model.similarities(marks).astype(float))
    kept = values > 0.1
    project = vectors[:, kept] / np.sqrt(values[kept])
    known, hard = bad, good[:most_words]
    for _ in range(3):
        x = model.similarities(known + hard) @ project
        w = fit_machine(x, np.repeat([1.0, -1.0], [len(known), len(hard)]))
        model = model._replace(weights=project @ w[:-1], bias=float(w[-1]))
        harmless = model.margins(good)
        hard = list(dict.fromkeys([*good[:most_words], *(good[i] for i in np.argsort(-harmless)[: most_words // 2])]))
    low, high = np.quantile(harmless, 0.9999), np.quantile(model.margins(bad), 0.2)
    return model._replace(middle=float((low + high) / 2), scale=float(6 / max(high - low, 0.05)))


_KNOWN: dict[int, float] = {}  # margins of words this worker has seen, by key


def worst_uses(margins: np.ndarray, text: np.ndarray, n_texts: int, uses: int) -> np.ndarray:
    """Mean of each text's `uses` highest margins, or of all if it has fewer; -inf without any."""
    order = np.lexsort((-margins, text))
    margins, text = np.clip(margins[order], -1, 1), text[order]
    length = np.bincount(text, minlength=n_texts)
    top = np.arange(len(text)) - (np.cumsum(length) - length)[text] < uses
    out = np.bincount(text[top], margins[top], n_texts) / np.clip(length, 1, uses)
    return np.where(length > 0, out, -np.inf)


def score(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text", uses: int = 2) -> DataFrame:
    """Add `score` (0 to 1) to every row; a column of that name is replaced.

    `uses` is how many of a text's most toxic words are averaged; take 1 for short messages.
    Null texts, texts without words, and all texts if there is no model score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of landmarks
    kept = docs.drop("score")

    def margins(model, texts, words, first):
        """Of the words at `first`, from memory where possible."""
        keys = words.keys[first]
        salt = mix(np.uint64([len(model.sizes)]) + BASE + np.float64([model.bias]).view(np.uint64))[0]
        keys = (keys ^ salt).tolist()
        new = [i for i, k in enumerate(keys) if k not in _KNOWN]
        if len(_KNOWN) + len(new) > 1_500_000:
            _KNOWN.clear()
            new = list(range(len(keys)))
        data = texts.data.tobytes()
        spelled, owner = [], []
        for i in new:
            word = START + data[words.start[first[i]] : words.stop[first[i]]].decode().lower().translate(INSERTED)
            for at in range(0, max(len(word) - LONGEST // 2, 1), LONGEST // 2):
                spelled.append(word[at : at + LONGEST])
                owner.append(i)
        worst = np.full(len(keys), -np.inf)
        np.maximum.at(worst, np.array(owner, int), model.margins(spelled))
        for i in new:
            _KNOWN[keys[i]] = float(worst[i])
        return np.array([_KNOWN[k] for k in keys])

    def run(batches):
        model = shared.value
        for texts in text_slices(batches, text_col):
            words, n = split_words(texts), texts.rows.num_rows
            worst = np.full(n, -np.inf)
            if model is not None and len(words.keys):
                _, first, which = np.unique(words.keys, return_index=True, return_inverse=True)
                worst = worst_uses(margins(model, texts, words, first)[which], words.text, n, uses)
            scores = 1 / (1 + np.exp(-np.clip(model.scale * (worst - model.middle) if model else worst, -700, 700)))
            scores[np.isneginf(worst)] = 0.0
            yield pa.RecordBatch.from_arrays(
                [*texts.rows.columns, pa.array(scores)], [*texts.rows.schema.names, "score"]
            )

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").filter(~held_out)
    scored = score(docs, train(docs.join(labels, "doc_id")))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
