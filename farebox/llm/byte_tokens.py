"""Byte-level tokenizing that encodes each distinct word of many texts once.

Tokenizers of this family split texts into words before they merge anything.
Here all texts of a part are split together, and the ids of their words are
looked up as a column.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import regex

OTHER, LETTER, NUMBER, SPACE = range(4)
KINDS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}
BLANK, APOSTROPHE = map(ord, " '")
#: Endings that are words of their own.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
LONGEST = 64  # bytes of a word worth remembering


def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(every), OTHER, np.uint8)
    for kind, pattern in KINDS.items():
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def word_starts(codes: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks the code points at which words start; ``first`` marks those at which texts do.

    Words are runs of one kind with at most one blank in front, or one of
    ENDINGS after an apostrophe.  The last of several white-space characters
    is left to the next word.  ``first`` has one more entry, for the end.
    """
    kind = kinds[codes]
    space = kind == SPACE
    start = first.copy()
    start[1:-1] |= (kind[1:] != kind[:-1]) & ((codes[:-1] != BLANK) | space[1:])
    start[:-2] |= space[:-1] & ~space[1:] & ~first[1:-1]
    at = np.flatnonzero((codes == APOSTROPHE) & start[:-1])
    for ending in ENDINGS:
        found = at[at + len(ending) < len(codes)]
        for i, letter in enumerate(ending, 1):
            found = found[(codes[found + i] == ord(letter)) & ~first[found + i]]
        start[found + 1] = False
        start[found + len(ending) + 1] = True
    return start


def byte_characters() -> dict[int, str]:
    """The characters by which vocabularies write bytes: printable ones stay, the others follow from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def _values(column: pa.Array, at: np.ndarray | slice = slice(None)) -> list[bytes]:
    """The bytes of a column between the given rows, by default of each row."""
    _, places, content = column.buffers()
    edges = np.frombuffer(places, np.int64, len(column) + 1)[at].tolist()
    content = memoryview(content or b"")
    return [bytes(content[begin:end]) for begin, end in zip(edges, edges[1:])]


class CachedTokenizer:
    """Encodes texts as the library does; one for each worker."""

    def __init__(self, definition: str, most: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.added = [token["content"] for token in parts["added_tokens"]]
        before = parts["pre_tokenizer"] or {}
        self.by_word = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not (
            before["add_prefix_space"] or parts["normalizer"]
        )
        self.kinds, self.characters = character_kinds(), byte_characters()
        self.words: dict[bytes, bytes] = {}
        self.most = most

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of distinct words; short ones are remembered."""
        merge = self.tokenizer.model.tokenize
        fresh = {
            word: array("I", [token.id for token in merge(word.decode("latin-1").translate(self.characters))]).tobytes()
            for word in words
            if word not in self.words
        }
        found = [fresh[word] if word in fresh else self.words[word] for word in words]
        if len(self.words) + len(fresh) > self.most:
            self.words.clear()
        self.words.update((word, ids) for word, ids in fresh.items() if len(word) <= LONGEST)
        return found

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts one after the other, and the number of words before each text and at the end."""
        ends = np.cumsum([0, *map(len, texts)])
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        first = np.zeros(len(codes) + 1, bool)
        first[ends] = True
        starts = np.flatnonzero(word_starts(codes, self.kinds, first) if len(codes) else first)
        places = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(np.int8(1) + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), out=places[1:])
        buffers = [None, pa.py_buffer(places[starts]), pa.py_buffer(joined.encode())]
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
        return words, np.searchsorted(starts, ends)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text, as the library gives them."""
        whole = [i for i, text in enumerate(texts) if not self.by_word or any(token in text for token in self.added)]
        apart = dict.fromkeys(whole, "")  # texts with added tokens are left to the library
        words, before = self.split([apart.get(i, text) for i, text in enumerate(texts)])
        coded = words.dictionary_encode()
        ids = pa.array(self._look_up(_values(coded.dictionary)), pa.large_binary()).take(coded.indices)
        found = _values(ids, before) if len(ids) else [b""] * len(texts)
        for i, one in zip(whole, self.tokenizer.encode_batch([texts[i] for i in whole], add_special_tokens=False)):
            found[i] = array("I", one.ids).tobytes()
        return found
