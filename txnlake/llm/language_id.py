"""Language identification by cross-parsing.

Each language is a suffix automaton of some labelled text. A text is parsed
into the longest phrases that occur in a language's sample; the language that
needs the fewest bits for them (phrases times the cost of pointing into its
sample) wins.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from txnlake.llm.text import text_slices

STRETCH = 256  # characters parsed at a time; a phrase ends at a stretch's end


class LanguageModel:
    """The automata of all languages as one table: automaton state and letter class to next state."""

    def __init__(self, samples: dict[str, str], most_letters: int = 126):
        self.languages = sorted(samples)
        letters: dict[str, int] = {}
        for language in self.languages:
            for c in samples[language]:
                if c.isalpha():
                    letters[c.lower()[0]] = letters.get(c.lower()[0], 0) + 1
        kept = sorted(letters, key=lambda c: (-letters[c], c))[:most_letters]
        self.classes = {c: i + 2 for i, c in enumerate(kept)}  # 0: not a letter, 1: any other letter
        self.width = len(kept) + 2
        table = self.table()
        automata = [self.automaton(table[points(samples[x])].tolist()) for x in self.languages]
        self.states = max((len(a) for a in automata), default=1)
        self.next = np.full((len(automata), self.states, self.width), -1, np.int32)
        for i, a in enumerate(automata):
            for state, edges in enumerate(a):
                self.next[i, state, list(edges)] = list(edges.values())
        self.cost = np.array([np.log2(len(samples[x]) + 2) for x in self.languages])

    def table(self) -> np.ndarray:
        """The letter class of every code point."""
        table = np.zeros(sys.maxunicode + 1, np.uint8)
        everything = np.arange(128, sys.maxunicode + 1, dtype=np.uint32)
        everything = everything[(everything < 0xD800) | (everything > 0xDFFF)]
        text = everything.tobytes().decode("utf-32-le")
        table[everything] = np.fromiter((c.isalpha() for c in text), np.uint8, len(text))
        for c, i in self.classes.items():
            table[[ord(c), *([ord(c.upper())] if len(c.upper()) == 1 else [])]] = i
        return table

    @staticmethod
    def automaton(text: list[int]) -> list[dict[int, int]]:
        """Edges of the suffix automaton of a sequence of letter classes."""
        edges, link, length, last = [{}], [-1], [0], 0
        for c in text:
            new, p = len(edges), last
            edges.append({})
            link.append(0)
            length.append(length[last] + 1)
            while p >= 0 and c not in edges[p]:
                edges[p][c] = new
                p = link[p]
            if p >= 0:
                q = edges[p][c]
                if length[q] > length[p] + 1:
                    copy = len(edges)
                    edges.append(dict(edges[q]))
                    link.append(link[q])
                    length.append(length[p] + 1)
                    while p >= 0 and edges[p].get(c) == q:
                        edges[p][c] = copy
                        p = link[p]
                    link[q] = copy
                    q = copy
                link[new] = q
            last = new
        return edges

    def phrases(self, classes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Phrases per language and stretch [start, stop), all stretches parsed in step."""
        order = np.argsort(start - stop, kind="stable")
        start, length = start[order], (stop - start)[order]
        edges = self.next.reshape(-1)
        base = (np.arange(len(self.languages), dtype=np.int64) * self.states)[:, None]
        state = np.zeros((len(self.languages), len(start)), np.int64)
        count = np.zeros(state.shape, np.int32)
        for i in range(int(length[0]) if len(length) else 0):
            n = int(np.searchsorted(-length, -i))  # stretches longer than i
            letter = classes[start[:n] + i]
            found = edges[(base + state[:, :n]) * self.width + letter]
            ended = found < 0
            count[:, :n] += ended
            anew = edges[base * self.width + letter]  # the phrase that starts with this letter
            state[:, :n] = np.where(ended, np.maximum(anew, 0), found)
        out = np.empty_like(count)
        out[:, order] = count + 1
        return out


def points(text: str) -> np.ndarray:
    """Code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def train(docs: DataFrame, text_col: str, label_col: str, rows: int = 200, characters: int = 30_000) -> LanguageModel:
    """Learn from labelled texts: per language, up to `rows` texts (those of lowest hash) and of
    them `characters` characters. Null texts and labels are left out.
    """
    known = docs.filter(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(label_col).alias("label"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("rank")
    )
    samples = {}
    for (label,) in known.select("label").distinct().collect():
        texts = known.filter(F.col("label") == label).orderBy("rank").limit(rows).select("text").collect()
        samples[label] = "\n".join(t.text for t in texts)[:characters]
    return LanguageModel(samples)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1: how clearly it beats the next language) to every row.

    Null texts and texts without a letter give `und` and 0, as do all texts if no
    language was learned. Columns of `docs` with those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by languages and characters
    kept = docs.drop("lang_pred", "score")
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]

    def run(batches):
        model = shared.value
        table, names = model.table(), np.array([*model.languages, "und"], object)
        for texts in text_slices(batches, text_col, 1_000_000):
            first_bytes = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
            ends = first_bytes[texts.offsets]
            classes = table[points(texts.data.tobytes().decode())].astype(np.int64)
            stretches = -(-np.diff(ends) // STRETCH)
            owner = np.repeat(np.arange(len(stretches)), stretches)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
            start = ends[owner] + place * STRETCH
            count = np.zeros((len(model.languages), len(stretches)))
            parsed = model.phrases(classes, start, np.minimum(start + STRETCH, ends[owner + 1]))
            for i, row in enumerate(parsed):
                count[i] = np.bincount(owner, row, len(stretches)) * model.cost[i]
            letters = np.concatenate([[0], np.cumsum(classes > 0)])[ends]
            known = (np.diff(letters) > 0) & bool(model.languages)
            best, score = np.full(len(stretches), -1), np.zeros(len(stretches))
            if model.languages and known.any():
                ranked = np.sort(count[:, known], axis=0)
                best[known] = count[:, known].argmin(0)
                score[known] = 1 - ranked[0] / (ranked[0] + ranked[1]) if len(ranked) > 1 else 1.0
            yield pa.RecordBatch.from_arrays(
                [*texts.rows.columns, pa.array(names[best], pa.string()), pa.array(score)],
                [*texts.rows.schema.names, "lang_pred", "score"],
            )

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from its text; a quarter of the documents is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    )
    model = train(docs.filter(~F.col("held_out")), "text", "lang")
    return identify(docs.drop("lang"), model).drop("text")
