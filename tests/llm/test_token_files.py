"""Byte-level encoding by distinct words against the library. All texts are made up for the test."""

import random

import numpy as np

from txnlake.llm.token_files import encode_text, tokenizer_file
from txnlake.llm.word_encoder import WordEncoder


def test_words_encode_like_whole_texts():
    rng = random.Random(0)
    words = WordEncoder(tokenizer_file("byte_bpe_50k.json"))
    alphabet = ["a", "b", "É", "1", "'", "'ll", ".", " ", " ", "  ", "\n", "\t", "\x1c", "\xa0", "　", "漢", "🙂", "Ġ"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 25))) for _ in range(20_000)]
    texts += ["<|endoftext|> x", "", " ", "x" * 3000, "word " * 500]
    words.most = 300_000  # so that the memory is emptied again and again, also within a text
    for text in texts:
        expected = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode_text(text, words), "<u4").tolist() == expected, repr(text)


def test_memory_is_bounded_in_bytes():
    words = WordEncoder(tokenizer_file("byte_bpe_50k.json"), most=200_000)
    for i in range(200):
        assert words[f"{i} " + "xyz" * 1000]
        assert sum(len(k) + len(v) for k, v in words.items()) < 250_000
    words.forget()
    assert not words and not words.pieces


def test_latin_words_are_encoded_without_the_library_splitting_them():
    words = WordEncoder(tokenizer_file("byte_bpe_50k.json"))
    library, words.tokenizer = words.tokenizer, None
    text = " it's  Écou,tez 12'll\tA\x1cb!? "
    for stretch in (text, " plain", "\x7f'", "'velvet", ""):
        expected = library.encode(stretch, add_special_tokens=False).ids
        assert np.frombuffer(words[stretch], "<u4").tolist() == expected, repr(stretch)
