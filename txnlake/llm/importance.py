"""Importance resampling: draw the documents that look most like a target collection.

Texts are described by hashed runs of words. The ratio of how often a bucket is
used in the target and in the corpus gives its gain; a document's weight is the
mean gain of its features. Random noise that depends on the document's id alone
turns the highest sums into a weighted draw without replacement.

The texts of a batch are joined with a separator between them. One pass of a
regular expression finds all words, and runs that would cross a separator are
masked before they are counted.
"""

from __future__ import annotations

import re
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from txnlake.llm.packed import stored
from txnlake.llm.text import text_slices

BUCKETS = 10_000
SEPARATOR = b"\0"
WORD_OR_SEPARATOR = re.compile(rb"[0-9a-z\x80-\xff]+|\0")
# Lower-case letters, and no separators inside texts.
PLAIN = bytes(ord(" ") if b == 0 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def features(texts: list[bytes], longest: int = 2, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to `longest` words, the text each is in, and the number of words per text."""
    found = WORD_OR_SEPARATOR.findall(SEPARATOR.join(t.translate(PLAIN) for t in texts) + SEPARATOR)
    sums = np.fromiter(map(crc32, found), np.uint32, len(found))
    ends = np.flatnonzero(np.fromiter(map(SEPARATOR.__eq__, found), bool, len(found)))
    text = np.searchsorted(ends, np.arange(len(found)))
    until = ends[text] - np.arange(len(found))  # words from here to the end of the text
    which, owner = [sums[until > 0] % buckets], [text[until > 0]]
    for n in range(2, longest + 1):  # lengthen each run by a blank and the next word
        blanks = map(crc32, repeat(b" "), sums[:-1].tolist())
        sums = np.fromiter(map(crc32, found[n - 1 :], blanks), np.uint32, max(len(found) - n + 1, 0))
        whole = until[: len(sums)] >= n
        which.append(sums[whole] % buckets)
        owner.append(text[: len(sums)][whole])
    return np.concatenate(which), np.concatenate(owner), np.diff(ends, prepend=-1) - 1


def bucket_counts(docs: DataFrame, text_col: str = "text", longest: int = 2, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks send one row per bucket at most."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for texts in text_slices(batches):
            which, _, _ = features(texts.rows.column("text").cast("binary").fill_null(b"").to_pylist(), longest, buckets)
            total += np.bincount(which, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    n = len(corpus)
    above = (target + 1).astype(float) * float(corpus.sum() + n)
    below = (corpus + 1).astype(float) * float(target.sum() + n)
    return np.floor(1000 * np.log(above / below)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, text_col: str = "text", longest: int = 2) -> DataFrame:
    """Add `n_words`, `n_features` and `weight`, the mean gain of the text's features, rounded down.

    A text without words, or null, has weight 0. Columns of `docs` with these names are replaced.
    """
    names = ["n_words", "n_features", "weight"]
    kept = docs.drop(*names)
    shared = docs.sparkSession.sparkContext.broadcast(gain)  # one number per bucket

    def run(batches):
        for texts in text_slices(batches, text_col):
            rows = texts.rows
            data = rows.column(text_col).cast("binary").fill_null(b"").to_pylist()
            which, owner, n_words = features(data, longest, len(shared.value))
            n_features = np.bincount(owner, minlength=len(data))
            total = np.bincount(owner, shared.value[which], len(data)).astype(np.int64)
            columns = [n_words, n_features, total // np.maximum(n_features, 1)]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *(pa.array(c, pa.int64()) for c in columns)], [*rows.schema.names, *names]
            )

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *(StructField(n, LongType()) for n in names)]))


def noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a checksum of the seed and the row's id."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def draw(weighed: DataFrame, percent: int, id_col: str = "doc_id", seed: int = 7, least_words: int = 20) -> DataFrame:
    """Add `score`, and `rank` for the drawn rows: `percent` of those with `least_words` words, best scores first.

    Ties go to the smaller id; rows equal in both are ranked in any order. Scores
    are whole numbers within a fixed range, so a count per score places every row
    without sorting the table in one task, and the noise keeps any one score rare.
    """
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(id_col, seed)), "scores")
    allowed = F.col("n_words") >= least_words
    per_score = scored.filter(allowed).groupBy("score").agg(F.count("*").alias("_n"))
    places = per_score.select(
        "score",
        (F.sum("_n").over(Window.orderBy(F.desc("score"))) - F.col("_n")).alias("_before"),
        F.floor(F.sum("_n").over(Window.partitionBy()) * percent / 100).alias("_drawn"),
    )
    rank = F.col("_before") + F.row_number().over(Window.partitionBy("score", allowed).orderBy(id_col))
    return (
        scored.join(F.broadcast(places), "score", "left")
        .withColumn("rank", F.when(allowed & (rank <= F.col("_drawn")), rank))
        .select(*weighed.columns, "score", "rank")
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, text_col: str = "text", **options) -> DataFrame:
    """Weigh every document by its likeness to the target texts and draw `percent` of them; see `weigh` and `draw`."""
    gain = gains(bucket_counts(target, text_col), bucket_counts(docs, text_col))
    return draw(weigh(docs, gain, text_col).drop(text_col), percent, **options)


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, those most like the benchmark texts being likeliest."""
    docs, target = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(docs.select("doc_id", "text"), target).select("doc_id", "n_features", "weight", "score", "rank")
