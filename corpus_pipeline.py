"""From raw documents to training tokens: filter, remove copies, remove benchmark passages, encode.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last returns every document's tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.chunk_reuse import decode, encode
from txnlake.llm.decontamination import contaminated
from txnlake.llm.packed import stored
from txnlake.llm.quality_model import classify
from txnlake.llm.quality_rules import apply_rules
from txnlake.llm.similar_texts import similar_texts
from txnlake.llm.token_files import tokenizer_file


def trusted_spelling(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text."""
    verdicts = classify(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(verdicts.filter("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def sound_structure(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return apply_rules(docs).filter("kept").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-identical ones."""
    copies = similar_texts(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    leaks = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as packed little-endian 32-bit integers, and the text that they decode to."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    # Stored in between, so that no task needs the memory of two Python workers at once.
    encoded = decode(stored(encode(docs.select("doc_id", "text"), tokenizer).drop("text"), "ids"), tokenizer)
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("quality classifier", trusted_spelling),
    ("quality rules", sound_structure),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("byte-pair encoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
