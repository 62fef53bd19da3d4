"""Byte-pair encoding of texts through the tokenizers library, each distinct word once per worker."""

from __future__ import annotations

import json
import re

import numpy as np
from tokenizers import Tokenizer

# How byte-level tokenizers split texts of ASCII and Latin letters. The library takes longer for that than for the encoding.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
WORD = re.compile(f" ?[{LATIN}]+")
PLAIN = re.compile(rf"[\x00-\x7f{LATIN}]*")
SPLIT = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{LATIN}]+| ?[0-9]+| ?[^\t-\r 0-9{LATIN}]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in vocabularies
BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in SHOWN)}
ENTRY_BYTES = 250  # what a remembered stretch takes besides its text and ids


def byte_names(text: str) -> str:
    """The characters that stand for the text's bytes in a byte-level vocabulary."""
    if text.isascii() and text.isprintable():
        return text.replace(" ", chr(BYTE_NAMES[32]))
    return text.encode().decode("latin-1").translate(BYTE_NAMES)


class WordEncoder(dict):
    """Maps a stretch of text to the bytes of its ids (little-endian, 32 bits each).

    A stretch must begin and end where the tokenizer always splits. Stretches
    and the pieces in them are remembered in about `most` bytes; when these are
    full, the memory is emptied, so it never outgrows a worker. A worker keeps it
    for later tasks, unless they call `forget`.
    """

    def __init__(self, path: str, most: int = 200_000_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        splitter = self.tokenizer.pre_tokenizer
        settings = json.loads(splitter.__getstate__()) if splitter and not self.tokenizer.normalizer else {}
        self.byte_level = BYTE_LEVEL.items() <= settings.items()
        self.model = self.tokenizer.model
        self.pieces: dict[str, bytes] = {}
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.size, self.most = 0, most

    def forget(self) -> None:
        """Free the memory of stretches and pieces."""
        self.clear()
        self.pieces.clear()
        self.size = 0

    def piece(self, text: str) -> bytes:
        """The ids of a piece, as the tokenizer's own splitting gives it."""
        ids = self.pieces.get(text)
        if ids is None:
            ids = self.pieces[text] = self.merged(text)
            self.size += len(text) + len(ids) + ENTRY_BYTES
        return ids

    def merged(self, piece: str) -> bytes:
        return b"".join([self.packed[t.id] for t in self.model.tokenize(piece)])

    def has_special(self, text: str) -> bool:
        """Whether the text spells out an added token, which the library matches before all else."""
        return any(s in text for s in self.special)

    def whole(self, text: str) -> bytes:
        """The library's own encoding of a text."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, text: str) -> bytes:
        if self.size >= self.most:
            self.forget()
        if self.byte_level and WORD.fullmatch(text):
            ids = self.merged(byte_names(text))
        elif self.byte_level and PLAIN.fullmatch(text):
            pieces = SPLIT.findall(text)
            if len(pieces) == 1:
                ids = self.merged(byte_names(text))
            else:  # a piece is a stretch as well
                ids = b"".join([self[piece] for piece in pieces])
        else:
            normalizer = self.tokenizer.normalizer
            plain = normalizer.normalize_str(text) if normalizer else text
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(plain) if plain else ()
            ids = b"".join([self.piece(piece) for piece, _ in pieces])
        self[text] = ids
        self.size += len(text) + len(ids) + ENTRY_BYTES
        return ids


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file; reused by later tasks of the same worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
