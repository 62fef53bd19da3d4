"""Quality classifier: how surprising a text's spelling is to a model of trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over the bytes of
words. Histories run across words, so it also knows which may follow which. Counts and discounts are plain Spark aggregates over (n-gram, count)
tables. Blocks of documents look up their distinct n-grams in shards of the
model, so no worker holds all of it. A text is rejected if its perplexity is
above a quantile, per language, of trusted texts that the model hasn't seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.packed import Blocks, answered, pack, questions, stored, unpack
from txnlake.llm.text import SPACE, Texts, mix, runs, split_words

ORDER = 5
WEIGHT = 1 << 56  # marks the key of a history's interpolation weight


class Spelling:
    """The n-grams of some texts, one for every byte of a word and the blank after it.

    An n-gram of bytes is one integer, the newest byte lowest. Words are parted
    by one blank, whatever stood there; a text is preceded by blanks.
    """

    def __init__(self, texts: Texts):
        words = split_words(texts)
        length = words.stop - words.start
        before = np.where(np.diff(words.text, prepend=-1) > 0, ORDER - 1, 0)
        step = before + length + 1
        place = np.cumsum(step) - step + before
        data = np.full(int(step.sum()), 32, np.uint64)
        inside = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
        data[np.repeat(place, length) + inside] = texts.data[~SPACE[texts.data]]
        grams = data.copy()
        for i in range(1, ORDER):
            grams[i:] |= data[:-i] << np.uint64(8 * i)
        counted = np.ones(len(grams), bool)
        heads = place[before > 0]
        for i in range(1, ORDER):
            counted[heads - i] = False
        self.grams = grams[counted]
        self.size = np.bincount(words.text, length + 1, len(texts.offsets) - 1).astype(np.int64)

    def counts(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams with their occurrences in the marked texts."""
        return np.unique(self.grams[np.repeat(texts, self.size)], return_counts=True)


def lookup_keys(grams: np.ndarray) -> np.ndarray:
    """Sorted model keys that the probabilities of these n-grams need, of every order."""
    keys = []
    for n in range(1, ORDER + 1):
        grams_n = np.unique(grams & np.uint64((1 << 8 * n) - 1))
        keys += [gram_key(grams_n, n), gram_key(np.unique(grams_n >> np.uint64(8)), n, True)]
    return np.sort(np.concatenate(keys))


def gram_key(grams: np.ndarray, n: int, weight: bool = False) -> np.ndarray:
    return mix(grams | np.uint64(n << 48 | weight * WEIGHT))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """The model of a table of full-length n-grams (`gram`) and how often each occurs (`n`).

    Gives `n_gram_order`, `gram`, `weight` (whether the row is a history's weight)
    and `value`. A probability is its n-gram's value plus the history's weight
    times the probability one order lower; below single bytes all are equally likely.
    """
    counts = stored(counts, "counts")  # every order below is counted from these
    levels = [counts.select(F.lit(ORDER).alias("order"), "gram", "n")]
    for n in range(ORDER - 1, 0, -1):  # lower orders count the different bytes seen before
        levels.append(
            levels[-1]
            .groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * n) - 1)).alias("gram"))
            .agg(F.count("*").alias("n"))
            .select(F.lit(n).alias("order"), "gram", "n")
        )
    grams = levels[0]
    for level in levels[1:]:
        grams = grams.union(level)
    grams = stored(grams, "grams")
    ones = [F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)]
    discount = F.lit(0.0)
    for row in grams.groupBy("order").agg(*ones).collect():  # one row per order
        n1, n2, n3, n4 = (max(row[f"n{i}"], 1) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        taken = [min(max(r - (r + 1) * y * b / a, 0.1), r - 0.1) for r, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        of_row = F.when(F.col("n") == 1, taken[0]).when(F.col("n") == 2, taken[1]).otherwise(taken[2])
        discount = F.when(F.col("order") == row["order"], of_row).otherwise(discount)
    grams = grams.withColumn("taken", discount).withColumn("history", F.shiftright("gram", 8))
    histories = grams.groupBy("order", "history").agg(F.sum("n").alias("size"), F.sum("taken").alias("freed"))
    values = grams.join(histories, ["order", "history"]).select(
        "order", "gram", F.lit(False).alias("weight"), ((F.col("n") - F.col("taken")) / F.col("size")).alias("value")
    )
    weights = histories.select("order", "history", F.lit(True), F.col("freed") / F.col("size"))
    return values.union(weights)


def by_shard(model: DataFrame, shards: int) -> DataFrame:
    """The model's keys and values, packed for the shards that own them."""

    def run(batches):
        for batch in batches:
            order, gram, weight, value = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            marks = order.astype(np.uint64) << np.uint64(48) | weight.astype(np.uint64) * np.uint64(WEIGHT)
            keys = mix(gram.astype(np.uint64) | marks)
            sort = np.argsort(keys)
            yield from questions(-1, keys[sort], shards, values=value[sort].astype(np.float32))

    return model.mapInArrow(run, "shard int, block bigint, keys binary, values binary")


def perplexity(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `n_bytes` (of words) and `perplexity` per byte of every text, by a model of the texts whose ids are in `trusted`.

    Null and blank texts have a null perplexity. Without trusted text every byte
    is equally likely.
    """
    blocks = Blocks(docs, id_col, text_col)
    shards = blocks.shards
    ids = trusted.select(F.col(trusted.columns[0]).alias("id")).distinct()
    members = blocks.ids().join(ids, "id").groupBy("block").agg(F.collect_list("id").alias("answer"))
    members = stored(members.withColumn("shard", F.lit(0)), "members")

    def pieces(texts):
        for first, last in runs(texts.offsets, 1_000_000):
            at = texts.offsets[first : last + 1]
            yield first, last, Spelling(Texts(texts.rows, texts.data[at[0] : at[-1]], at - at[0]))

    def count(block, ids, flags, texts, given):
        if not given["members"]:
            return
        members = set(given["members"][0])
        mine = np.array([i in members for i in ids], bool)
        grams, n = zip(*(spelling.counts(mine[first:last]) for first, last, spelling in pieces(texts)))
        grams, which = np.unique(np.concatenate(grams), return_inverse=True)  # pieces share most n-grams
        n = np.bincount(which, np.concatenate(n)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(n)], ["gram", "n"])

    counts = blocks.map(count, "gram bigint, n bigint", members=members).groupBy("gram").agg(F.sum("n").alias("n"))
    model = by_shard(kneser_ney(counts), shards)

    def ask(block, ids, flags, texts, _):
        grams = [np.zeros(0, np.uint64), *(np.unique(s.grams) for _, _, s in pieces(texts))]
        yield from questions(block, lookup_keys(np.unique(np.concatenate(grams))), shards)

    def answer(asked: pa.Table, model: pa.Table) -> pa.Table:
        keys = np.concatenate([np.zeros(0, np.uint64), *(unpack(x, np.uint64) for x in model.column("keys").to_pylist())])
        values = answered(model.column("values").to_pylist(), np.float32)
        sort = np.argsort(keys)
        keys, values = np.append(keys[sort], ~np.uint64(0)), np.append(values[sort], np.float32(np.nan))
        answers = []
        for wanted in (unpack(x, np.uint64) for x in asked.column("keys").to_pylist()):
            at = np.searchsorted(keys, wanted)
            answers.append(pack(np.where(keys[at] == wanted, values[at], np.float32(np.nan))))
        return pa.table(
            {"block": asked.column("block"), "shard": asked.column("shard"), "answer": pa.array(answers, pa.binary())}
        )

    asked = blocks.map(ask, "shard int, block bigint, keys binary")
    answers = (
        asked.groupBy("shard")
        .cogroup(model.groupBy("shard"))
        .applyInArrow(answer, "block bigint, shard int, answer binary")
    )

    def rate(block, ids, flags, texts, given):
        spellings = []  # of each piece its distinct n-grams, and their numbers in the order of the text
        for first, last, s in pieces(texts):
            grams = np.unique(s.grams)
            spellings.append((first, last, s.size, grams, np.searchsorted(grams, s.grams).astype(np.int32)))
        every = np.unique(np.concatenate([np.zeros(0, np.uint64), *(grams for _, _, _, grams, _ in spellings)]))
        keys, values = lookup_keys(every), answered(given["answers"], np.float32)
        chance = np.full(len(every), 1 / 256)
        for n in range(1, ORDER + 1):
            grams = every & np.uint64((1 << 8 * n) - 1)
            seen = values[np.searchsorted(keys, gram_key(grams, n))] if len(keys) else chance
            weight = values[np.searchsorted(keys, gram_key(grams >> np.uint64(8), n, True))] if len(keys) else chance
            chance = np.nan_to_num(seen, nan=0.0) + np.nan_to_num(weight, nan=1.0) * chance
        bits = np.log2(chance)
        out, n_bytes = np.full(len(ids), np.nan), np.zeros(len(ids), np.int64)
        for first, last, size, grams, places in spellings:
            if not len(places):
                continue
            some = np.flatnonzero(size)
            begin = np.cumsum(size) - size
            total = np.add.reduceat(bits[np.searchsorted(every, grams)][places], begin[some])
            n_bytes[first:last] = size
            out[first + some] = np.exp2(-total / size[some])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(n_bytes), pa.array(out, from_pandas=True)],
            ["id", "n_bytes", "perplexity"],
        )

    result = stored(blocks.map(rate, "id bigint, n_bytes bigint, perplexity double", answers=answers), "perplexity")
    blocks.close()
    return result


def classify(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, id_col: str = "doc_id") -> DataFrame:
    """`doc_id`, `perplexity`, `threshold` and `kept` for every row of `docs` (id, `text`, `lang`).

    `labels` (`doc_id`, `quality`) marks trusted texts with quality 1. Four fifths
    of them train the model; of the others, the threshold keeps the share `quantile`
    per language. It is wider for short texts, whose perplexity varies more. A
    language without such texts, null included, takes the highest threshold of all.
    Texts without words are not kept. If nothing is trusted, every text with words
    is kept.
    """
    trusted = labels.filter("quality = 1").select("doc_id")
    training = F.pmod(F.xxhash64("doc_id"), F.lit(5)) != 0
    rated = perplexity(docs, trusted.filter(training), id_col).withColumnRenamed("id", "doc_id")
    languages = docs.select(F.col(id_col).alias("doc_id"), "lang").dropDuplicates(["doc_id"])
    rated = rated.join(languages, F.equal_null(rated["doc_id"], languages["doc_id"]), "left").select(
        rated["doc_id"], "n_bytes", "perplexity", "lang"
    )
    fresh = rated.join(trusted.filter(~training).distinct(), "doc_id", "left_semi")
    width = 1 + 4 / F.sqrt(F.greatest("n_bytes", F.lit(1)))
    highest = F.percentile_approx(F.col("perplexity") / width, quantile, 10000)
    highest *= 1 + 1 / F.count("perplexity")  # the quantile of a few texts is too low
    limits = {
        r["lang"]: r["threshold"]
        for r in fresh.groupBy("lang").agg(highest.alias("threshold")).collect()
        if r["threshold"] is not None
    }  # one row per language
    limit = F.lit(max(limits.values(), default=float("inf")))
    for lang, value in limits.items():
        if lang is not None:
            limit = F.when(F.col("lang") == lang, value).otherwise(limit)
    limit = limit * width
    return rated.select(
        "doc_id",
        "perplexity",
        limit.alias("threshold"),
        F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("kept"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document by a model of trusted documents, and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return classify(docs, spark.read.parquet(f"{folder}/labels.parquet"))
