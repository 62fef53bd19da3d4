"""SentencePiece encoding and decoding through a table of distinct chunks.

The model marks every blank, and none of its pieces continues past the start of
a run of marks. So a text falls into marked words, each a run of blanks and
what follows it, that are segmented independently. A batch's distinct marked
words are segmented once each; its texts are then put together from their
ids by position.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from txnlake.llm.text import text_slices
from txnlake.llm.token_files import tokenizer_file

MARK = "▁"
MARKED_WORD = re.compile(" *[^ ]+| +")
SLICE_BYTES = 4_000_000


def crosses_marks(model: SentencePieceProcessor) -> bool:
    """Whether a piece holds a mark behind another character, so that marked words can't be encoded alone."""
    return any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.get_piece_size()))


def segment(model: SentencePieceProcessor, words: list[str]) -> list[list[int]]:
    """The ids of each marked word. The library puts the first blank back itself."""
    ids = model.encode([w[1:] for w in words], num_threads=1)
    for i, word in enumerate(words):
        if word == " ":
            ids[i] = [model.piece_to_id(MARK)]
    return ids


def encode_texts(model: SentencePieceProcessor, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and where each text starts (and the last ends)."""
    table: defaultdict[str, int] = defaultdict()
    table.default_factory = table.__len__  # a word's number is its place in the table
    places, n_words = [np.zeros(0, np.int64)], []
    for text in texts:
        found = MARKED_WORD.findall(" " + text.replace(MARK, " ")) if text else []
        places.append(np.fromiter(map(table.__getitem__, found), np.int64, len(found)))
        n_words.append(len(found))
    pieces = segment(model, list(table))
    length = np.fromiter(map(len, pieces), np.int64, len(pieces))
    first = np.cumsum(length) - length
    flat = np.fromiter((i for ids in pieces for i in ids), np.int32, int(length.sum()))
    at = np.concatenate(places)
    ends = np.concatenate([[0], np.cumsum(length[at])])
    ids = flat[np.arange(ends[-1]) + np.repeat(first[at] - ends[:-1], length[at])]
    return ids, ends[np.concatenate([[0], np.cumsum(n_words, dtype=np.int64)])]


def encode(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add `ids`, the text's piece ids without begin or end ids.

    Null and empty texts have none. A column of `docs` named `ids` is replaced;
    every other column and every row, repeated ones too, is kept. A long text is
    handled by itself and needs memory in proportion to its length.
    """
    if crosses_marks(SentencePieceProcessor(model_file=model_file)):
        raise ValueError(f"{model_file} has pieces that run across blanks")
    kept = docs.drop("ids")

    def run(batches):
        model = SentencePieceProcessor(model_file=model_file)
        for texts in text_slices(batches, text_col, SLICE_BYTES):
            rows = texts.rows
            ids, offsets = encode_texts(model, rows.column(text_col).fill_null("").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "ids"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("ids", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add `decoded`, the text that `ids` stand for; null ids give null. A column named `decoded` is replaced."""
    kept = encoded.drop("decoded")

    def run(batches):
        model = SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = [None if ids is None else model.decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"]
                )

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("decoded", StringType())]))


def digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every text; give the number of ids and the checksums of ids and text."""
    both = decode(encode(docs.select("doc_id", "text"), model_file).drop("text"), model_file)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, with checksums of both results."""
    return digests(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))
