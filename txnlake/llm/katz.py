"""Language-model scoring with Katz backoff over word bigrams.

Counts of the whole training part are kept in shards by key. Seen bigrams get a
Good-Turing discounted share of their history's count. The mass this frees goes
to unseen followers in proportion to their unigram probabilities, through a
backoff weight that makes every history's distribution sum to exactly one. One
extra unigram stands for all unknown words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.packed import MOST_COUNTED, Blocks, answered, pack, questions, stored, total_counts, unpack
from txnlake.llm.text import BASE, Texts, mix, word_keys

END, START = np.uint64(1), np.uint64(2)
COUNTS = "shard int, block bigint, keys binary, counts binary"
SCORES = "id bigint, flag boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def discounts(of_counts: list[int]) -> np.ndarray:
    """What is kept of counts 0 to `MOST_COUNTED` (larger ones are kept whole), after Good and Turing.

    Where counts of counts are too irregular for that, as in tiny corpora, half
    an occurrence is taken off instead.
    """
    n, k = np.array([0, *of_counts], float), MOST_COUNTED - 1
    r = np.arange(1, k + 1)
    with np.errstate(all="ignore"):
        common = (k + 1) * n[k + 1] / n[1]
        kept = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
    if not (np.isfinite(kept).all() and (kept > 0).all() and (kept < 1).all()):
        kept = (r - 0.5) / r
    return np.array([0, *kept, 1.0])


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of every text's words and end, the key before each, and the text each is in."""
    words, owner = word_keys(texts, lower=True)
    n = len(texts.offsets) - 1
    keys = np.full(len(words) + n, END)
    keys[np.arange(len(words)) + owner] = words
    length = np.bincount(owner, minlength=n) + 1
    before = np.roll(keys, 1)
    before[np.cumsum(length) - length] = START
    return keys, before, np.repeat(np.arange(n), length)


def pairs(before: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix(mix(before + BASE) ^ keys)


def score(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by the model of the texts where `train` is true.

    Gives id, the flag, tokens (words and one end), how many are known, the
    training tokens, and two log10 probabilities: of smoothed single words
    (`base_score`) and of the Katz model (`score`). Null texts score as empty
    ones: their end alone. Without training texts every token is unknown.
    """
    blocks = Blocks(docs, id_col, text_col, train)
    shards = blocks.shards

    def count(of):
        def ask(block, ids, flags, texts, _):
            keys, before, owner = tokens(texts)
            distinct, which = np.unique(of(before, keys), return_inverse=True)
            counts = np.bincount(which[flags[owner]], minlength=len(distinct)).astype(np.int64)
            yield from questions(block, distinct, shards, counts=counts)

        return total_counts(blocks.map(ask, COUNTS))

    singles, single_stats = count(lambda before, keys: keys)
    doubles, double_stats = count(pairs)
    kept_single, kept_double = discounts(single_stats[:MOST_COUNTED]), discounts(double_stats[:MOST_COUNTED])
    distinct_words, train_tokens = single_stats[MOST_COUNTED:]
    r = np.arange(1, MOST_COUNTED + 1)
    freed = float(((1 - kept_single[1:]) * r * np.array(single_stats[:MOST_COUNTED])).sum()) or 1.0
    whole = train_tokens if train_tokens and kept_single[1] < 1 and single_stats[0] else train_tokens + freed

    def word_probability(counts: np.ndarray) -> np.ndarray:
        kept = kept_single[np.minimum(counts, MOST_COUNTED)] * counts
        return np.where(counts > 0, kept, freed) / whole

    def looked_up(texts, given):
        """Counts of the texts' tokens, and of their distinct bigrams with one place of each."""
        keys, before, owner = tokens(texts)
        _, word = np.unique(keys, return_inverse=True)
        counts = (answered(given["singles"], np.int64) >> 1)[word]
        _, place, pair = np.unique(pairs(before, keys), return_index=True, return_inverse=True)
        return counts, answered(given["doubles"], np.int64), place, pair, before, owner

    def sum_followers(block, ids, flags, texts, given):
        counts, double, place, _, before, _ = looked_up(texts, given)
        histories, history = np.unique(before, return_inverse=True)
        own = np.flatnonzero(double & 1)
        at, total = history[place[own]], double[own] >> 1
        kept = kept_double[np.minimum(total, MOST_COUNTED)] * total

        def sums(x):
            return np.bincount(at, x, len(histories)).astype(np.float32)

        lower = sums(word_probability(counts[place[own]]))
        yield from questions(block, histories, shards, seen=sums(total), kept=sums(kept), lower=lower)

    def backoff(table: pa.Table) -> pa.Table:
        keys = [unpack(x, np.uint64) for x in table.column("keys").to_pylist()]
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        seen, kept, lower = (
            np.bincount(which, np.concatenate([unpack(x, np.float32) for x in table.column(c).to_pylist()]))
            for c in ("seen", "kept", "lower")
        )
        left = seen - kept
        left = np.where(left > 1e-3, left, 1.0)  # a history without discounted followers gets one more token
        size = kept + left
        weight = np.where(seen > 0, left / size / np.maximum(1 - lower, 1e-9), 1.0)
        both = np.stack([size, weight], 1).astype(np.float32)[which]
        parts = np.split(both, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table(
            {
                "block": table.column("block"),
                "shard": table.column("shard"),
                "answer": pa.array([pack(p.ravel()) for p in parts], pa.binary()),
            }
        )

    asked = blocks.map(
        sum_followers,
        "shard int, block bigint, keys binary, seen binary, kept binary, lower binary",
        singles=singles,
        doubles=doubles,
    )
    histories = asked.groupBy("shard").applyInArrow(backoff, "block bigint, shard int, answer binary")

    def total(block, ids, flags, texts, given):
        counts, double, _, pair, before, owner = looked_up(texts, given)
        _, history = np.unique(before, return_inverse=True)
        size, weight = answered(given["histories"], np.float32).reshape(-1, 2)[history].T.astype(float)
        double = (double >> 1)[pair]
        kept = kept_double[np.minimum(double, MOST_COUNTED)] * double
        chance = np.where(double > 0, kept / size, weight * word_probability(counts))
        base = (counts + 0.5) / (train_tokens + 0.5 * (distinct_words + 1))
        n = len(ids)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(flags),
                pa.array(np.bincount(owner, minlength=n)),
                pa.array(np.bincount(owner[counts > 0], minlength=n)),
                pa.array(np.full(n, train_tokens)),
                pa.array(np.bincount(owner, np.log10(base), n)),
                pa.array(np.bincount(owner, np.log10(chance), n)),
            ],
            ["id", "flag", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    result = stored(blocks.map(total, SCORES, singles=singles, doubles=doubles, histories=histories), "scores")
    blocks.close()
    return result


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score(docs, ~held_out).select(
        F.col("id").alias("doc_id"),
        (~F.col("flag")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
