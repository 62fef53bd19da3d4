"""Word-piece token counts in linear time, without building the pieces.

Greedy longest-match segmentation runs on an automaton: the vocabulary's trie,
plus for every node a failure link (the node for what is left after popping the
longest pieces) and how many pieces that pops. A word costs one step per byte
and one per popped link, never a restart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from txnlake.llm.text import split_words, text_slices
from txnlake.llm.token_files import tokenizer_file

CONTINUES = "##"


class PieceAutomaton:
    """Trie of a word-piece vocabulary with failure links and popped-piece counts.

    Pieces that start with `##` continue a word, all others begin one. Nodes 0
    and 1 are the roots of these two kinds.
    """

    def __init__(self, vocabulary: list[str]):
        edges: list[dict[int, int]] = [{}, {}]
        piece = [False, False]
        for entry in vocabulary:
            inner = entry.startswith(CONTINUES) and len(entry) > len(CONTINUES)
            node = int(inner)
            for byte in entry.removeprefix(CONTINUES if inner else "").encode():
                if byte not in edges[node]:
                    edges[node][byte] = len(edges)
                    edges.append({})
                    piece.append(False)
                node = edges[node][byte]
            piece[node] = node > 1
        self.fail = np.full(len(edges), -1, np.int64)
        self.pops = np.zeros(len(edges), np.int64)
        level = [0, 1]
        while level:
            below = []
            for parent in level:
                for byte, node in edges[parent].items():
                    below.append(node)
                    if piece[node]:
                        self.fail[node], self.pops[node] = 1, 1
                        continue
                    at, popped = self.fail[parent], self.pops[parent]
                    while at >= 0 and byte not in edges[at]:
                        popped += self.pops[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[node], self.pops[node] = edges[at][byte], popped
            level = below
        pairs = sorted((node << 8 | byte, to) for node, out in enumerate(edges) for byte, to in out.items())
        self.keys, self.to = np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    def step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The next node of each, or -1."""
        if not len(self.keys):
            return np.full(len(nodes), -1)
        wanted = nodes << 8 | data
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.to[at], -1)

    def lengths(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Pieces of each word data[start:stop]; 0 for a word that the vocabulary can't spell."""
        order = np.argsort(start - stop, kind="stable")
        start, length = start[order], (stop - start)[order]
        node, count = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        for i in range(int(length[0]) if len(length) else 0):
            live = np.flatnonzero(node[: np.searchsorted(-length, -i)] >= 0)
            while live.size:  # pop pieces until the byte fits
                found = self.step(node[live], data[start[live] + i])
                node[live[found >= 0]] = found[found >= 0]
                live = live[found < 0]
                count[live] += self.pops[node[live]]
                node[live] = self.fail[node[live]]
                live = live[node[live] >= 0]
        live = np.flatnonzero(node > 1)
        while live.size:  # pop what is left at the word's end
            count[live] += self.pops[node[live]]
            node[live] = self.fail[node[live]]
            live = live[node[live] > 1]
        out = np.empty_like(count)
        out[order] = np.where(node == 1, count, 0)
        return out


def piece_vocabulary(path: str) -> list[str]:
    """The pieces of a sentencepiece model in word-piece spelling."""
    model = SentencePieceProcessor(model_file=path)
    entries = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))
    ]
    return [e[1:] if e.startswith("▁") else CONTINUES + e for e in entries if e.strip("▁")]


def count_tokens(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` to every row.

    A word that the vocabulary can't spell counts as one token and as unknown.
    Null and blank texts have none. Columns of `docs` with these names are replaced.
    """
    names = ["n_words", "n_tokens", "n_unknown"]
    shared = docs.sparkSession.sparkContext.broadcast(PieceAutomaton(vocabulary))  # as large as the vocabulary
    kept = docs.drop(*names)

    def run(batches):
        automaton = shared.value
        for texts in text_slices(batches, text_col):
            words, n = split_words(texts), texts.rows.num_rows
            _, first, which = np.unique(words.keys, return_index=True, return_inverse=True)
            pieces = automaton.lengths(texts.data, words.start[first], words.stop[first])[which]
            counts = [
                np.bincount(words.text, minlength=n),
                np.bincount(words.text, np.maximum(pieces, 1), n),
                np.bincount(words.text, pieces == 0, n),
            ]
            yield pa.RecordBatch.from_arrays(
                [*texts.rows.columns, *(pa.array(c.astype(np.int64)) for c in counts)],
                [*texts.rows.schema.names, *names],
            )

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *(StructField(n, LongType()) for n in names)]))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word-piece tokens of every document, to size training runs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, piece_vocabulary(tokenizer_file("piece_bpe_32k.model"))).drop("text")
