"""Byte-pair encoding and decoding that reuses chunks shared by documents.

A rolling hash of the last bytes decides where a text is cut, so equal passages
are cut alike wherever they stand and a worker encodes them once. A cut can
divide a word. The two parts are then encoded again as one stretch, widened
until both of its ends are blanks, where the tokenizer always splits; from
there on the ids agree with those of the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from txnlake.llm.text import BYTE_KEYS, text_slices
from txnlake.llm.token_files import tokenizer_file
from txnlake.llm.word_encoder import encoder

WINDOW = 16


def cut_points(data: np.ndarray, mean: int = 256) -> np.ndarray:
    """Where content says to cut: the hash of the last bytes is 0 modulo `mean` (a power of two).

    Cuts never fall inside a character.
    """
    if len(data) <= WINDOW:
        return np.zeros(0, np.int64)
    keys = BYTE_KEYS[data]
    shift = np.uint64(64 - mean.bit_length() + 1)
    rolling = np.zeros(len(data) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        rolling = rolling * np.uint64(0x9E3779B97F4A7C15) + keys[i : i + len(rolling)]
    at = np.flatnonzero(rolling >> shift == 0) + WINDOW
    return at[(at < len(data)) & ((data[np.minimum(at, len(data) - 1)] & 0xC0) != 0x80)]


class ChunkEncoder:
    """Encodes texts from remembered chunks; `most` bytes of chunks are kept."""

    def __init__(self, path: str, most: int = 30_000_000):
        self.words = encoder(path)
        self.chunks: dict[bytes, tuple[str, bytes, str] | str] = {}
        self.size, self.most = 0, most

    def chunk(self, data: bytes) -> tuple[str, bytes, str] | str:
        """Text before the first blank, ids of all words between, text after the last blank.

        A chunk without a blank is all text.
        """
        known = self.chunks.get(data)
        if known is None:
            first, *rest = data.decode().split(" ")
            known = (first, b"".join([self.words[w] for w in rest[:-1]]), rest[-1]) if rest else first
            self.size += len(data)
            if self.size > self.most:
                self.chunks.clear()
                self.size = len(data)
            self.chunks[data] = known
        return known

    def encode(self, data: bytes, cuts: list[int]) -> bytes:
        """Ids of a whole text, given where to cut it."""
        out, open_word = [], ""
        for a, b in zip([0, *cuts], [*cuts, len(data)]):
            chunk = self.chunk(data[a:b])
            if isinstance(chunk, str):
                open_word += chunk
            else:
                out += self.words[open_word + chunk[0]], chunk[1]
                open_word = chunk[2]
        out.append(self.words[open_word])
        return b"".join(out)


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add `ids`, the text's ids as packed little-endian 32-bit integers.

    The tokenizer must split at every blank. Null texts encode as empty ones, and
    a column of `docs` named `ids` is replaced. Every other column is kept.
    """
    kept = docs.drop("ids")
    out_schema = StructType([*kept.schema.fields, StructField("ids", BinaryType())])

    def run(batches):
        chunks = ChunkEncoder(tokenizer)
        for texts in text_slices(batches, text_col):
            whole, cuts = texts.data.tobytes(), cut_points(texts.data)
            ids = []
            for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
                data = whole[a:b]
                if b"<|" in data and chunks.words.has_special(text := data.decode()):
                    ids.append(chunks.words.whole(text))
                else:
                    own = cuts[np.searchsorted(cuts, a + WINDOW) : np.searchsorted(cuts, b)] - a
                    ids.append(chunks.encode(data, own.tolist()))
            yield pa.RecordBatch.from_arrays(
                [*texts.rows.columns, pa.array(ids, pa.binary())], [*texts.rows.schema.names, "ids"]
            )
        chunks.words.forget()

    return kept.mapInArrow(run, out_schema)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add `decoded`, the text that the packed `ids` stand for, special tokens included."""
    kept = encoded.drop("decoded")
    out_schema = StructType([*kept.schema.fields, StructField("decoded", StringType())])

    def run(batches):
        library = encoder(tokenizer).tokenizer
        table = [library.id_to_token(i) for i in range(library.get_vocab_size())]
        names = np.array(table, object)

        def text(ids: bytes | None) -> str | None:
            if ids is None:
                return None
            ids = np.frombuffer(ids, "<u4")
            if library.decoder is None:  # the library then puts blanks between tokens
                return " ".join(names[ids].tolist())
            return library.decode(ids.tolist(), skip_special_tokens=False)

        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = [text(x) for x in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"]
                )

    return kept.mapInArrow(run, out_schema)


def digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text; give the number of ids and the checksums of ids and text."""
    both = decode(encode(docs.select("doc_id", "text"), tokenizer).drop("text"), tokenizer)
    return both.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, with checksums of both results."""
    return digests(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
