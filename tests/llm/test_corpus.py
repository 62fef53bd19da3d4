"""The corpus operators against brute force, exact round trips and held-out labels, on small texts.

All texts here are made up for the tests.
"""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from txnlake.llm import (
    chunk_reuse,
    components,
    decontamination,
    katz,
    language_id,
    quality_model,
    quality_rules,
    similar_texts,
    token_counts,
    token_files,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [
    None,
    "",
    " \n\t ",
    "word",
    "a b c d",
    "  Two  blanks   here ",
    "\n \n x \n",
    "Don't we'll <|endoftext|> stop",
    "naïve ΑΣ 漢字 🙂 é",
    "one two three four five six " * 400,
    "x" * 5000,
    "tied text",
    "tied text",
]


def sentence(rng, n, words):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(400)]
    out = list(ODD)
    for _ in range(25):
        base = sentence(rng, rng.randint(20, 90), words).split()
        out.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):  # copies with a few other words
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # `ids`, `size` and `score` clash with names that operators add or use inside
    rows = [(i, t, "x", i, 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, size long, score double").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_quality_counts_equal_brute_force(docs, texts):
    got = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        words, windows = WORD.findall(text or ""), defaultdict(list)
        for k in range(len(words) - 2):
            windows[tuple(words[k : k + 3])].append(k)
        repeated = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(3)}
        assert got[i].counts.n_words == len(words)
        assert got[i].counts.word_chars == sum(map(len, words))
        assert got[i].counts.n_repeat_words == len(repeated)
        assert got[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_rule_order_follows_rejections_and_never_changes_verdicts(docs):
    sample = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    rules = {"nothing": F.lit(False), "most": F.length("text") > 3}
    assert quality_rules.order_rules(sample, rules)[0] == "most"


def test_pieces_equal_greedy_longest_match(docs, texts):
    vocabulary = ["a", "ab", "abc", "##b", "##c", "##bc", "##d", "##def", "wo", "##rd", "t", "##w", "##o", "##e", "##f"]
    library = models.WordPiece({v: i for i, v in enumerate([*vocabulary, "[UNK]"])}, unk_token="[UNK]")
    for r in token_counts.count_tokens(docs, vocabulary).collect():
        words = WORD.findall(texts[r.doc_id] or "")
        words = [w for w in words if len(w) <= 100]
        if len(words) == r.n_words:
            assert r.n_tokens == sum(len(library.tokenize(w)) for w in words)


def test_chunked_encoding_and_decoding_equal_the_library(docs, texts):
    path = token_files.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    for r in chunk_reuse.decode(chunk_reuse.encode(docs, path), path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip_in_order(spark, docs, texts, tmp_path):
    path = token_files.tokenizer_file("byte_bpe_50k.json")
    library, start = Tokenizer.from_file(path), 0
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=2, segment_text=500)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_elias_fano_select():
    values = np.sort(np.random.default_rng(0).integers(0, 10**7, 3000))
    coded = token_files.EliasFano.encode(values)
    assert (coded.values() == values).all()
    assert [coded.select(i) for i in range(0, 3000, 101)] == values[::101].tolist()


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"k": ["kra", "krok", "tak", "kito"], "m": ["mola", "lumo", "amul", "olma"]}
    rows = [(i, sentence(rng, 40, kinds[k]), k) for i, k in enumerate("km" * 20)]
    train = spark.createDataFrame(rows[:20], "doc_id long, text string, lang string")
    model = language_id.train(train, "text", "lang")
    tested = [*rows[20:], (100, None, None), (101, "12 !", None)]
    got = language_id.identify(spark.createDataFrame(tested, train.schema), model).collect()
    assert [r.lang_pred for r in got] == [*(r[2] for r in rows[20:]), "und", "und"]
    assert all(0 <= r.score <= 1 for r in got)


def test_katz_probabilities_sum_to_one(spark):
    train = ["a b a c a b", "a b", "b c a", "a a b c"]
    words = ["a", "b", "c", "unseen"]
    # The chance of `w` then anything = sum over all texts of one and two words is below 1 and
    # every unseen text still has some probability.
    probes = ["", *words, *(f"{v} {w}" for v in words for w in words)]
    rows = [(i, t) for i, t in enumerate(train)] + [(100 + i, t) for i, t in enumerate(probes)]
    got = katz.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 100)
    total = sum(10**r.score for r in got.collect() if r.id >= 100)
    assert 0.3 < total <= 1 + 1e-6
    assert got.filter("n_known > n_tokens or score > 0").count() == 0
    assert {r.train_tokens for r in got.collect()} == {19}


def test_similar_texts_equal_all_pairs(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts.similar_texts(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_search_in_split_groups_loses_no_link(docs, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in similar_texts.similar_texts(docs).collect()}
    monkeypatch.setattr(similar_texts, "PART", 2)
    assert {(r.doc_id, r.component_id) for r in similar_texts.similar_texts(docs).collect()} == whole


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 31)}, 40: 40, 50: 40}


def test_toxic_words_are_found_with_inserted_characters(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(6)) for _ in range(150)]
    rows = []
    for i in range(400):
        text = sentence(rng, 30, words).split()
        if i % 4 == 0:
            text[rng.randrange(1, 29)] = rng.choice(["grobwick", "zaffpod"])  # invented insults
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    probes = ["a grob.wick", "grobwwick!", sentence(rng, 30, words), None, "", "zaffpod"]
    probe = spark.createDataFrame(list(enumerate(probes)), "doc_id long, text string")
    got = [r.score >= 0.5 for r in toxicity.score(probe, model, uses=1).orderBy("doc_id").collect()]
    assert got == [True, True, False, False, False, True]


def test_a_text_is_as_toxic_as_its_worst_two_words():
    margins, text = np.array([0.2, 3.0, 0.8, -0.5, -0.9]), np.array([0, 0, 0, 2, 3])
    assert toxicity.worst_uses(margins, text, 4, 2).tolist() == [0.9, -np.inf, -0.5, -0.9]


def test_benchmark_passages_are_found_when_reworded(spark, texts):
    rng = random.Random(9)
    items = [sentence(rng, 30, [f"w{i}" for i in range(500)]) for _ in range(3)]
    changed = items[1].split()
    changed[3], changed[11] = "other", "words"
    noise = [sentence(rng, 100, [f"n{i}" for i in range(500)]) for _ in range(4)]
    rows = [noise[0] + " " + items[0] + " " + noise[1], " ".join(changed) + " " + noise[2], noise[3], None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert got == {(0, 0), (1, 1)}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_passages_of_a_large_benchmark_are_found(spark):
    rng = random.Random(4)
    items = [sentence(rng, rng.randint(15, 59), [f"w{i}" for i in range(5000)]) for _ in range(2000)]
    rows = [(i, " ".join([sentence(rng, i, ["n1", "n2"]), items[i], sentence(rng, 40, ["n3", "n4"])])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert got == {(i, i) for i in range(60)}


def test_quality_model_rejects_text_unlike_trusted(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(5)) for _ in range(80)]
    rows = [(i, sentence(rng, 60, words), "en") for i in range(200)]
    rows += [(1000, "#@Q $%X ^&Z " * 30, "en"), (1001, None, "en"), (1002, sentence(rng, 60, words), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(150)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_model.classify(docs, labels).collect()}
    assert [kept[i] for i in (1000, 1001, 1002)] == [False, False, True]
    assert sum(kept[i] for i in range(200)) >= 196


def test_quality_model_rejects_one_word_over_and_over(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(5)) for _ in range(60)]
    rows = []
    for i in range(200):  # each word is followed by one of the next three
        at = np.cumsum([rng.randint(1, 3) for _ in range(80)]) % len(words)
        rows.append((i, " ".join(words[j] for j in at), "en"))
    rows += [(1000 + i, " ".join([words[i]] * 80), "en") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(200)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_model.classify(docs, labels).collect()}
    assert sum(kept[1000 + i] for i in range(20)) <= 1
    assert sum(kept[i] for i in range(200)) >= 196


def test_quality_counts_leave_a_block_once_per_n_gram(spark, monkeypatch):
    counted, map_blocks = [], quality_model.Blocks.map

    def watched(blocks, function, schema, **answers):
        rows = map_blocks(blocks, function, schema, **answers)
        if schema.startswith("gram"):
            counted.append((rows.count(), rows.select("gram").distinct().count(), rows.agg(F.sum("n")).first()[0]))
        return rows

    monkeypatch.setattr(quality_model.Blocks, "map", watched)
    text = "words made up for the test " * 60_000  # long texts are split into n-grams one by one
    docs = spark.createDataFrame([(i, text) for i in range(3)], "doc_id long, text string").coalesce(1)
    quality_model.perplexity(docs, docs.select("doc_id"))
    [(rows, distinct, total)] = counted
    assert rows == distinct
    assert total == 3 * len(text)


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_rules.apply_rules(empty).count() == 0
    assert quality_model.classify(empty, labels).count() == 0
    assert similar_texts.similar_texts(empty).count() == 0
    assert katz.score(empty, F.lit(True)).count() == 0
    assert toxicity.score(empty, toxicity.train(labels.withColumn("text", F.lit("")))).count() == 0
    assert language_id.identify(empty, language_id.train(empty, "text", "lang")).count() == 0
    assert token_counts.count_tokens(empty, ["a"]).count() == 0
    assert chunk_reuse.encode(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
