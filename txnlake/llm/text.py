"""Vectorised access to the texts of Arrow batches.

Words are maximal runs without the six ASCII separators (space, tab, newline,
vertical tab, form feed, carriage return). They are found and hashed over the
raw UTF-8 bytes of many texts at once, so no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\x0b\x0c\r")] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (a bijection, so it adds no collisions)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


class Texts(NamedTuple):
    """Some rows of a batch: the bytes of their texts end to end, and where each starts."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of some texts: 64-bit keys, the text each is in, and its byte range."""

    keys: np.ndarray
    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def text_slices(batches, column: str = "text", most: int = 2_000_000) -> Iterator[Texts]:
    """Cut batches into runs of whole rows with about `most` bytes of text; null reads as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        for first, last in runs(offsets, most):
            at = offsets[first : last + 1]
            yield Texts(batch.slice(first, last - first), data[at[0] : at[-1]], at - at[0])


def runs(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with about `most` bytes each, or one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_keys(texts: Texts, lower: bool = False, most: int = 2_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words and the text each is in, for more text than is worth splitting at once."""
    keys, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, last in runs(texts.offsets, most):
        at = texts.offsets[first : last + 1]
        words = split_words(Texts(texts.rows, texts.data[at[0] : at[-1]], at - at[0]), lower)
        keys.append(words.keys)
        owner.append(words.text + first)
    return np.concatenate(keys), np.concatenate(owner)


def split_words(texts: Texts, lower: bool = False) -> Words:
    """The words of each text in order, optionally with A-Z in lower case."""
    data = LOWER[texts.data] if lower else texts.data
    if not data.size:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    inside = ~SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = texts.offsets[:-1][texts.offsets[:-1] < data.size]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= first[1:] | ~inside[1:]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not start.size:
        return Words(start.astype(np.uint64), start, start, stop)
    length = stop - start
    at = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(at, length)
    powers = np.full(int(length.max()), BASE, np.uint64)
    powers[0] = 1
    keys = np.add.reduceat(BYTE_KEYS[data[inside]] * np.cumprod(powers)[place], at)
    return Words(mix(keys), np.searchsorted(texts.offsets, start, "right") - 1, start, stop)


def grams(keys: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of n consecutive words within a text, and the text each is in."""
    if len(keys) < n:
        return keys[:0], text[:0]
    whole = text[n - 1 :] == text[: len(text) - n + 1]
    out = np.zeros(len(keys) - n + 1, np.uint64)
    for i in range(n):
        out = mix(out + BASE) ^ keys[i : len(keys) - n + 1 + i]
    return mix(out)[whole], text[: len(text) - n + 1][whole]
