"""Importance weights and the weighted draw against brute force. All texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from txnlake.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets(text, longest=2):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def brute_force(docs, target, percent):
    found = {i: buckets(t) for i, t in docs}
    s = Counter(b for _, bs in found.values() for b in bs)
    t = Counter(b for text in target for b in buckets(text)[1])
    all_s, all_t = s.total(), t.total()
    rows = {}
    for i, (_, bs) in found.items():
        gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in bs]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    order = sorted((i for i in rows if found[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(order[: percent * len(order) // 100])}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


def texts():
    rng = random.Random(1)
    words = ["Alpha", "beta", "GAMMA", "naïve", "漢字", "x1", "ÀB", "🙂", "delta"]
    out = [None, "", "...", "a", "a\0b A-B", "\0", "one two " * 3000, "z" * 9000, "tie " * 30, "tie " * 30]
    return out + [rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(150)]


def test_weights_scores_and_ranks_equal_brute_force(spark):
    docs, target = list(enumerate(texts())), ["Alpha beta", "beta gamma x1", None, ""]
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, weight int").repartition(3)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(frame, goal, percent=25).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in got} == brute_force(docs, target, 25)
    assert len(got) == len(docs)


def test_longer_runs_stay_within_their_text():
    data = [(t or "").encode() for t in texts()]
    which, owner, n_words = importance.features(data, longest=3)
    for i, text in enumerate(texts()):
        words, expected = buckets(text, 3)
        assert n_words[i] == words
        assert Counter(which[owner == i].tolist()) == Counter(expected)


def test_documents_like_the_target_are_drawn_more_often(spark):
    rng = random.Random(2)
    near, far = [f"n{i}" for i in range(50)], [f"f{i}" for i in range(50)]
    docs = [(i, " ".join(rng.choices(near if i % 4 == 0 else far, k=40))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(rng.choices(near, k=500)),)], "text string")
    got = importance.resample(spark.createDataFrame(docs, "doc_id long, text string"), target).filter("rank > 0")
    drawn = [r.doc_id for r in got.collect()]
    assert len(drawn) == 100
    assert sum(i % 4 == 0 for i in drawn) > 60


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert importance.resample(none, some).count() == 0
    assert importance.resample(some, none, percent=100).first().rank == 1
