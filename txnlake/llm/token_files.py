"""Token-id files: all documents' ids end to end, with Elias-Fano coded document boundaries.

A file row (a segment) holds the ids of a run of documents as one packed array
and the run's boundaries in about two bits per document plus the low bits of
each offset, so no table of 64-bit offsets is stored. Segments are written by
Spark in ascending document order and can be read independently.
"""

from __future__ import annotations

import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm.text import text_slices
from txnlake.llm.word_encoder import encoder
from txnlake.session import scratch_path

BLOCK = 64  # bytes of the high-bit vector per entry of the select directory


class EliasFano(NamedTuple):
    """A non-decreasing sequence of offsets, with constant-time-ish access to any of them."""

    n: int
    low_bits: int
    low: bytes
    high: bytes
    directory: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((int(values[-1]) >> low_bits) + n + 1 if n else 1, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        packed = np.packbits(high, bitorder="little")
        packed = np.pad(packed, (0, -len(packed) % BLOCK))
        ones = np.bitwise_count(packed).reshape(-1, BLOCK).sum(1)
        directory = np.concatenate([[0], np.cumsum(ones)]).astype("<u4")
        return cls(
            n,
            low_bits,
            np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
            packed.tobytes(),
            directory.tobytes(),
        )

    def select(self, i: int) -> int:
        """The i-th offset, reading one directory block and the offset's own low bits."""
        directory = np.frombuffer(self.directory, "<u4")
        block = int(np.searchsorted(directory, i, "right")) - 1
        bits = np.unpackbits(np.frombuffer(self.high, np.uint8, BLOCK, block * BLOCK), bitorder="little")
        place = block * BLOCK * 8 + int(np.flatnonzero(bits)[i - int(directory[block])])
        first = i * self.low_bits
        word = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return ((place - i) << self.low_bits) | (word >> first % 8 & (1 << self.low_bits) - 1)

    def values(self) -> np.ndarray:
        """All offsets."""
        high = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.n * self.low_bits]
        low = low.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((high - np.arange(self.n)) << self.low_bits) | low


# A blank with white space on both sides; elsewhere the tokenizer splits before a blank.
LONE_BLANK = re.compile(r"\s (?=\s|$)")
SEGMENT = (
    "part int, segment int, doc_ids array<bigint>, n_ids bigint, wide boolean, ids binary,"
    " low_bits int, low binary, high binary, directory binary"
)


def encode_text(text: str, words) -> bytes:
    """Ids of a text, word by word where that is sure to equal encoding it whole."""
    if words.has_special(text):
        return words.whole(text)
    if LONE_BLANK.search(text):
        return words[text] if len(text) < 200 else words.whole(text)
    if "\0" in text:
        first, *rest = text.split(" ")
        return words[first] + b"".join([words[" " + w] for w in rest])
    return b"".join(map(words.__getitem__, text.replace(" ", "\0 ").split("\0")))  # each word with the blank before it


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_text: int = 4_000_000,
) -> None:
    """Encode every document and write segments in ascending order of `id_col`.

    Null and empty texts give the end id alone; rows with equal ids stay next to
    each other. A segment holds about `segment_text` bytes of text, or one longer
    document. `tokenizer` is a byte-level tokenizer file that executors can read.
    """

    def segments(batches):
        words, part, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for texts in text_slices(batches, "text", segment_text):
            whole = texts.data.tobytes()
            encoded = [
                encode_text(whole[a:b].decode(), words) + end
                for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
            ]
            ids = np.frombuffer(b"".join(encoded), "<u4")
            wide = bool(ids.max() >= 1 << 16)
            stops = EliasFano.encode(np.cumsum([len(x) // 4 for x in encoded]))
            row = {
                "part": part,
                "segment": number,
                "doc_ids": texts.rows.column("id").to_pylist(),
                "n_ids": len(ids),
                "wide": wide,
                "ids": ids.tobytes() if wide else ids.astype("<u2").tobytes(),
                **{k: v for k, v in stops._asdict().items() if k != "n"},
            }
            number += 1
            yield pa.RecordBatch.from_pylist([row], schema=SEGMENT_ARROW)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange(parts, "id")
        .sortWithinPartitions("id")
        .mapInArrow(segments, SEGMENT)
        .write.option("compression", "zstd")
        .parquet(path)
    )


SEGMENT_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_ids", pa.int64()),
        ("wide", pa.bool_()),
        ("ids", pa.binary()),
        ("low_bits", pa.int32()),
        ("low", pa.binary()),
        ("high", pa.binary()),
        ("directory", pa.binary()),
    ]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: `doc_id`, `start` (ids before it), `n_tokens` and `ids`
    (packed little-endian 32-bit integers).
    """
    files = spark.read.schema(SEGMENT).parquet(path)
    sizes = files.select("part", "segment", "n_ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (  # one row per written partition
        sizes.groupBy("part")
        .agg(F.sum("n_ids").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    )
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("base")
    )

    def documents(batches):
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = np.frombuffer(row["ids"], "<u4" if row["wide"] else "<u2").astype("<u4")
                n = len(row["doc_ids"])
                stops = EliasFano(n, row["low_bits"], row["low"], row["high"], row["directory"]).values()
                starts = np.concatenate([[0], stops[:-1]])
                packed = ids.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * n, pa.int32()),
                        pa.array([row["segment"]] * n, pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array(stops - starts, pa.int64()),
                        pa.array([packed[4 * a : 4 * b] for a, b in zip(starts, stops)], pa.binary()),
                    ],
                    ["part", "segment", "doc_id", "place", "n_tokens", "ids"],
                )

    read = files.mapInArrow(
        documents, "part int, segment int, doc_id bigint, place bigint, n_tokens bigint, ids binary"
    )
    return read.join(F.broadcast(starts), ["part", "segment"]).select(
        "doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids"
    )


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files, read them back, and list each document's place and checksum."""
    path = scratch_path(spark, "token-files")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
