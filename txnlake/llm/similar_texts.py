"""Exact join of texts whose sets of word shingles overlap, by searching for T common occurrences.

1. Blocks of documents learn in how many texts each of their shingles occurs. A
   text can only have a partner if enough of its shingles occur elsewhere, which
   rules out most of a corpus at once.
2. Equal sets are reduced to one representative.
3. Two linked texts share one of their rarest shingles. Texts are grouped along
   these, and large groups are split into pairs of parts.
4. Only then are the shingles of grouped texts sent to where they are searched;
   up to here they stay in the blocks that they came from.
5. Within a part, each text merges the short inverted lists of its shingles and
   probes the long ones only for texts that are still possible (DivideSkip).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.components import connected_components
from txnlake.llm.packed import Blocks, answered, bucketed, questions, stored, total_counts
from txnlake.llm.text import Texts, grams, mix, word_keys

WORDS = 5
PERCENT = 75
PART = 1000  # texts of a group that are searched together


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle keys of each text, ordered by text and key, and the text each is in.

    A text with fewer words than a shingle has its whole sequence as its only one.
    """
    words, owner = word_keys(texts, lower=True)
    length = np.bincount(owner, minlength=len(texts.offsets) - 1)[owner] if len(owner) else owner
    parts = [grams(words, owner, WORDS)]
    for n in range(1, WORDS):
        parts.append(grams(words[length == n], owner[length == n], n))
    keys, owner = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], owner[new]


def least_shared(size):
    """Shingles that a text of this size has in common with any linked text, at least."""
    return -(-PERCENT * size // 100)


SETS = "block bigint, ids array<bigint>, sizes array<bigint>, set_keys array<bigint>, ends array<bigint>, shared binary"


def shared_shingles(docs: DataFrame, id_col: str, text_col: str) -> tuple[str, str]:
    """Store one row per block of documents with the sets of its texts: the table's name and folder.

    Per text it has the id, the number of shingles, and a key that equal sets
    have in common (null if empty). `shared` holds, one text after the other, the
    keys of the shingles that other texts have too, rarest first. `ends` says
    where each text's keys end; texts with too few of them for any link have none.
    """
    blocks = Blocks(docs, id_col, text_col)
    shards = blocks.shards

    def ask(block, ids, flags, texts, _):
        keys, n = np.unique(shingles(texts)[0], return_counts=True)
        yield from questions(block, keys, shards, counts=n.astype(np.int64))

    spread, _ = total_counts(blocks.map(ask, "shard int, block bigint, keys binary, counts binary"))

    def sets(block, ids, flags, texts, given):
        keys, owner = shingles(texts)
        texts_with = (answered(given["spread"], np.int64) >> 1)[np.unique(keys, return_inverse=True)[1]]
        n = len(ids)
        size = np.bincount(owner, minlength=n)
        edges = np.concatenate([[0], np.cumsum(size)])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(keys), dtype=np.uint64)])
        set_key = mix(sums[edges[1:]] - sums[edges[:-1]]).astype(np.int64)
        common = np.bincount(owner[texts_with > 1], minlength=n)
        shared, lengths = [], np.zeros(n, np.int64)
        for i in np.flatnonzero((common >= least_shared(size)) & (size > 0)):
            own, spread = keys[edges[i] : edges[i + 1]], texts_with[edges[i] : edges[i + 1]]
            own, spread = own[spread > 1], spread[spread > 1]
            shared.append(own[np.argsort(spread, kind="stable")].tobytes())
            lengths[i] = len(own)
        yield pa.RecordBatch.from_pydict(
            {
                "block": pa.array([block], pa.int64()),
                "ids": pa.array([ids], pa.list_(pa.int64())),
                "sizes": pa.array([size], pa.list_(pa.int64())),
                "set_keys": pa.array([pa.array(set_key, mask=size == 0).to_pylist()], pa.list_(pa.int64())),
                "ends": pa.array([np.cumsum(lengths)], pa.list_(pa.int64())),
                "shared": pa.array([b"".join(shared)], pa.binary()),
            }
        )

    result = bucketed(blocks.map(sets, SETS, spread=spread), blocks.shards, "sets")
    blocks.close()
    return result


def search(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all linked texts of a part; links within a known component are skipped."""
    n = len(ids)
    flat = np.concatenate(sets)
    _, token = np.unique(flat, return_inverse=True)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(token, kind="stable")
    postings, length = owner[order], np.bincount(token)
    begin = np.cumsum(length) - length
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    ordered = [np.sort(token[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    component, links = np.arange(n), []
    for q in range(n):
        if (component == component[0]).all():
            break
        own = ordered[q]
        own = own[np.argsort(length[own], kind="stable")]
        needed = int(least_shared(sizes[q]))
        long = needed // 2  # this many of the longest lists are probed, not merged
        short = own[: len(own) - long]
        spans = np.repeat(begin[short] - np.cumsum(length[short]) + length[short], length[short])
        merged = np.bincount(postings[spans + np.arange(len(spans))], minlength=n)
        possible = (merged >= needed - long) & (component != component[q])
        possible &= (100 * sizes >= PERCENT * sizes[q]) & (100 * sizes[q] >= PERCENT * sizes)
        probes = own[len(own) - long :]
        for other in np.flatnonzero(possible):
            if component[other] == component[q]:
                continue
            at = np.searchsorted(ordered[other], probes)
            found = ordered[other][np.minimum(at, len(ordered[other]) - 1)] == probes
            both = int(merged[other] + found.sum())
            if 100 * both >= PERCENT * (sizes[q] + sizes[other] - both):
                links.append((int(ids[q]), int(ids[other])))
                component[component == component[other]] = component[q]
    return links


def at_places(sets: DataFrame, places: DataFrame, schema: str) -> DataFrame:
    """`id`, `size`, `shared` and the further columns of `places` for the texts at `places` (`block`, `at`).

    `schema` is that of the result. The places go to the blocks, not the other way round.
    """
    more = [c for c in places.columns if c not in ("block", "at")]
    asked = places.groupBy("block").agg(F.collect_list(F.struct("at", *more)).alias("asked"))

    def fetch(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids, sizes, ends = (batch.column(c)[row].values.to_numpy() for c in ("ids", "sizes", "ends"))
                keys = np.frombuffer(batch.column("shared")[row].as_py(), np.int64)
                wanted = batch.column("asked")[row].values
                at = wanted.field("at").to_numpy()
                begins = np.concatenate([[0], ends[:-1]])
                for some in np.array_split(np.arange(len(at)), len(at) // 1000 + 1):
                    shared = [keys[begins[i] : ends[i]].tobytes() for i in at[some]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[at[some]]), pa.array(sizes[at[some]]), pa.array(shared, pa.binary())]
                        + [wanted.field(c).take(pa.array(some)) for c in more],
                        ["id", "size", "shared", *more],
                    )

    return sets.join(asked.hint("shuffle_hash"), "block").drop("block", "set_keys").mapInArrow(fetch, schema)


def link_groups(sets: DataFrame, places: DataFrame) -> DataFrame:
    """Links (`a`, `b`) that connect all linked texts among distinct sets, found at `places` (`id`, `block`, `at`)."""

    def rarest(batches):
        for batch in batches:
            ids, sizes = batch.column("id").to_pylist(), batch.column("size").to_pylist()
            for i, size, shared in zip(ids, sizes, batch.column("shared").to_pylist()):
                keys = np.frombuffer(shared, np.int64)
                first = keys[: len(keys) - int(least_shared(size)) + 1]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), i)), pa.array(first)], ["id", "key"])

    texts = at_places(sets, places.select("block", "at"), "id bigint, size bigint, shared binary")
    posted = texts.mapInArrow(rarest, "id bigint, key bigint")
    heads = posted.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("tail")).filter("head < tail")
    groups = connected_components(posted.join(heads, "key").select("id", "head"))
    groups = stored(groups.withColumnsRenamed({"node": "id", "component": "group"}), "groups")
    parts = groups.groupBy("group").agg(F.ceil(F.count("*") / PART).alias("parts"))
    placed = groups.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    # A part meets every other part of its group once; a group of one part meets itself.
    meets = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1),
        lambda x: F.struct(F.least(x, "part").alias("low"), F.greatest(x, "part").alias("high")),
    )
    found = placed.join(places, "id").select("block", "at", "group", "part", "parts")
    searched = (
        at_places(sets, found, "id bigint, size bigint, shared binary, group bigint, part bigint, parts bigint")
        .withColumn("pair", F.explode(meets))
        .filter("parts = 1 or pair.low < pair.high")
        .select("id", "size", "shared", "group", "pair")
    )

    def find(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shared").to_pylist()]
        links = search(table.column("id").to_numpy(), table.column("size").to_numpy(), sets)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return searched.groupBy("group", "pair").applyInArrow(find, "a bigint, b bigint")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` (the smallest id reachable by links) for every row.

    Two texts are linked if their sets of distinct five-word shingles, A-Z in
    lower case, have a Jaccard similarity of 0.75 or more. Null and blank texts
    have no shingles and no links. Rows that repeat an id count as that one text.
    """
    spark = docs.sparkSession
    name, folder = shared_shingles(docs, id_col, text_col)
    sets = spark.table(name)
    plain = spark.read.schema(sets.schema).parquet(folder)
    texts = plain.select("block", F.posexplode(F.arrays_zip("ids", "sizes", "set_keys", "ends")).alias("at", "t"), "ends")
    begin = F.when(F.col("at") > 0, F.get("ends", F.col("at") - 1)).otherwise(0)
    texts = texts.select(
        "block", "at", F.col("t.ids").alias("id"), F.col("t.sizes").alias("size"), F.col("t.set_keys").alias("set_key"),
        (F.col("t.ends") > begin).alias("can_link"),
    )
    copies = texts.filter("can_link").groupBy("set_key").agg(F.min(F.struct("id", "block", "at")).alias("first"))
    copies = stored(copies.select("set_key", "first.*"), "copies")
    linked = connected_components(link_groups(sets, copies.drop("set_key"))).withColumnRenamed("node", "id")
    spark.sql(f"DROP TABLE {name}")
    smallest = copies.join(linked, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    return texts.join(smallest, "set_key", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-identical documents that every document belongs to."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet"))
