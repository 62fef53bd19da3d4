"""Comparing words with all landmarks at once gives the kernel itself. All words are made up for the test."""

import random

import numpy as np

from txnlake.llm.toxicity import Subsequences, ToxicityModel, encode_words, subsequence_kernel


def test_shared_subsequences_sum_up_to_the_kernel():
    rng = random.Random(0)
    word = lambda most: "".join(rng.choices("abcdé漢", k=rng.randint(0, most)))
    landmarks, words = [word(8) for _ in range(30)], ["", "a", "zzzz", *(word(24) for _ in range(300))]
    a, b = encode_words(words), encode_words(landmarks)
    expected = subsequence_kernel(a[:, None], b[None])
    assert (expected > 0).sum() > 1000
    assert np.allclose(Subsequences.of(b).kernel(a), expected, rtol=1e-5, atol=1e-6)


def test_short_words_are_like_nothing():
    model = ToxicityModel.of(["^^made", "^^up"])
    assert not model.similarities(["", "x", "zz"]).any()
    assert model.similarities([]).shape == (0, 2)
