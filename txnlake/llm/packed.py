"""Documents packed into blocks, and sharded lookups that serve a whole block at once.

Scoring a text against corpus-wide counts means joining every n-gram of every
text with a count table. Here each block of documents sends every distinct
n-gram key once, as packed arrays, to the shard that owns it; the shard answers
in the same order. A key that is frequent everywhere still arrives once per
block. The texts stay where they are: blocks are stored bucketed by their
number, so only keys and answers are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.text import Texts, text_slices
from txnlake.session import scratch_path

ANSWERS = "block bigint, shard int, answer binary, stats array<bigint>"
MOST_COUNTED = 6  # counts of counts are kept for 1 to this many


def pack(array: np.ndarray) -> bytes:
    """An array as compressed bytes; sorted integer arrays are stored as differences."""
    if array.dtype == np.uint64:
        array = np.diff(array, prepend=np.uint64(0))
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.dtype.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, dtype) -> np.ndarray:
    """The array that `pack` stored."""
    dtype = np.dtype(dtype)
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    array = np.ascontiguousarray(planes.reshape(dtype.itemsize, -1).T).view(dtype).ravel()
    return np.cumsum(array, dtype=np.uint64) if dtype == np.uint64 else array


def shard_runs(keys: np.ndarray, shards: int) -> list[tuple[int, int, int]]:
    """(shard, first, last) of each shard's share of sorted 64-bit keys; a shard owns a range of keys."""
    width = (1 << 64) // shards + 1
    edges = np.searchsorted(keys, np.array([i * width for i in range(1, shards)], np.uint64))
    edges = [0, *edges.tolist(), len(keys)]
    return [(i, a, b) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]


class Blocks:
    """A table of documents packed into blocks of about `size` bytes of text."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, extra: Column | None = None, size: int = 16_000_000):
        """`extra`: a boolean column to keep with each document, false if null."""
        self.spark: SparkSession = docs.sparkSession
        self.shards = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"packed_{uuid.uuid4().hex}"

        def blocks(batches):
            part = TaskContext.get().partitionId()
            for number, texts in enumerate(text_slices(batches, "text", size)):
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([part << 32 | number], pa.int64()),
                        "ids": [texts.rows.column("id").to_pylist()],
                        "flags": [texts.rows.column("flag").to_pylist()],
                        "offsets": [texts.offsets.tobytes()],
                        "texts": [zstandard.ZstdCompressor(level=3).compress(texts.data.tobytes())],
                    }
                )

        flag = F.lit(False) if extra is None else F.coalesce(extra, F.lit(False))
        (
            docs.select(F.col(id_col).cast("bigint").alias("id"), flag.alias("flag"), F.col(text_col).alias("text"))
            .mapInArrow(
                blocks, "block bigint, ids array<bigint>, flags array<boolean>, offsets binary, texts binary"
            )
            .write.option("path", scratch_path(self.spark, "packed"))
            .option("compression", "none")
            .bucketBy(self.shards, "block")
            .saveAsTable(self.name)
        )

    def close(self) -> None:
        """Forget the table; its files stay in the scratch folder."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def ids(self) -> DataFrame:
        """The block of every document."""
        return self.spark.table(self.name).select("block", F.explode("ids").alias("id"))

    def map(self, function: Callable, schema: str, **answers: DataFrame) -> DataFrame:
        """Run `function(block, ids, flags, texts, answers)` over every block; it yields record batches.

        `answers` are tables with `block`, `shard` and `answer`. The function gets
        each by name, as the list of the block's answers in order of shards.
        """
        frame = self.spark.table(self.name)
        for name, answer in answers.items():
            gathered = answer.groupBy("block").agg(
                F.transform(F.sort_array(F.collect_list(F.struct("shard", "answer"))), lambda x: x["answer"]).alias(name)
            )
            frame = frame.join(gathered.hint("shuffle_hash"), "block", "left")
        names = list(answers)

        def run(batches):
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1)
                    data = zstandard.ZstdDecompressor().decompress(row.column("texts")[0].as_py())
                    texts = Texts(
                        row, np.frombuffer(data, np.uint8), np.frombuffer(row.column("offsets")[0].as_py(), np.int64)
                    )
                    ids, flags = row.column("ids")[0].as_py(), np.array(row.column("flags")[0].as_py(), bool)
                    given = {n: row.column(n)[0].as_py() or [] for n in names}
                    yield from function(row.column("block")[0].as_py(), ids, flags, texts, given)

        return frame.mapInArrow(run, schema)


def questions(block: int, keys: np.ndarray, shards: int, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows that carry a block's sorted distinct keys, and values of each key, to their shards."""
    for shard, a, b in shard_runs(keys, shards):
        yield pa.RecordBatch.from_pydict(
            {
                "shard": pa.array([shard], pa.int32()),
                "block": pa.array([block], pa.int64()),
                "keys": [pack(keys[a:b])],
                **{name: [pack(values[a:b])] for name, values in columns.items()},
            }
        )


def answered(answers: list[bytes], dtype) -> np.ndarray:
    """One array of a block's answers, in the order of its sorted keys."""
    return np.concatenate([np.zeros(0, dtype), *(unpack(a, dtype) for a in answers)])


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, so that lost executors cost no recomputation."""
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def bucketed(frame: DataFrame, shards: int, label: str) -> tuple[str, str]:
    """Write a table of blocks so that joins on `block` leave it in place: its name and folder."""
    name, path = f"{label}_{uuid.uuid4().hex}", scratch_path(frame.sparkSession, label)
    frame.write.option("path", path).option("compression", "none").bucketBy(shards, "block").saveAsTable(name)
    return name, path


def total_counts(asked: DataFrame) -> tuple[DataFrame, list[int]]:
    """Sum the `counts` that blocks sent per key, and answer each block with the totals.

    An answer is twice the total, plus 1 for the one block that owns the key (the
    first with a count), so that sums over distinct keys can be taken block by
    block. Also gives the number of keys with total 1 to `MOST_COUNTED`, the
    number of distinct keys, and the sum of all counts.
    """

    def shard(table: pa.Table) -> pa.Table:
        keys = [unpack(x, np.uint64) for x in table.column("keys").to_pylist()]
        counts = np.concatenate([unpack(x, np.int64) for x in table.column("counts").to_pylist()])
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, counts).astype(np.int64)
        given = np.flatnonzero(counts)
        owner = np.zeros(len(counts), np.int64)
        owner[given[np.unique(which[given], return_index=True)[1]]] = 1
        answers = np.split(2 * totals[which] + owner, np.cumsum([len(k) for k in keys])[:-1])
        of_counts = np.bincount(np.minimum(totals, MOST_COUNTED + 1), minlength=MOST_COUNTED + 2)
        stats = [*of_counts[1 : MOST_COUNTED + 1].tolist(), int((totals > 0).sum()), int(totals.sum())]
        return pa.table(
            {
                "block": table.column("block"),
                "shard": table.column("shard"),
                "answer": pa.array([pack(a) for a in answers], pa.binary()),
                "stats": pa.array([stats] + [None] * (len(answers) - 1), pa.list_(pa.int64())),
            }
        )

    answers = stored(asked.groupBy("shard").applyInArrow(shard, ANSWERS), "totals")
    summed = answers.select(F.posexplode("stats").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()
    stats = {r["at"]: r["n"] for r in summed}
    return answers, [stats.get(i, 0) for i in range(MOST_COUNTED + 2)]
