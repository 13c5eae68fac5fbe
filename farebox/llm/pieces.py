"""SentencePiece encoding by backtracking over longest matches, and decoding.

A merge-type vocabulary gives each text exactly one sequence of pieces: the
one in which every two neighbours, merged again from single characters, come
out as those two.  So words are not merged pair by pair.  An Aho-Corasick
automaton finds the longest piece at each position; pieces are taken from the
left as long as neighbours agree, else shortened or taken back, and positions
from which no sequence reaches the end are marked and not tried again.
"""

from __future__ import annotations

from array import array

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from farebox.llm.batches import map_batches, once_per_worker, texts_of
from farebox.llm.vocabulary import PieceVocabulary, WordTable, load_vocabulary


NEVER = float("inf")


def merge_steps(text: str, ranks: dict[str, int]) -> list[tuple[float, list[str]]]:
    """Merges single characters by rank, leftmost first, until no pair is a piece.

    Returns each state with the rank of the merge that ends it; NEVER for the last.
    """
    parts = list(text)
    steps = []
    while True:
        joined = [ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        best = min(joined, default=NEVER)
        steps.append((best, parts))
        if best == NEVER:
            return steps
        at = joined.index(best)
        parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]


class BacktrackingEncoder:
    """Encodes words with a vocabulary; one for each worker."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.pattern = vocabulary.word_pattern()
        steps = {piece: merge_steps(piece, vocabulary.ranks) for piece in vocabulary.ranks}
        reachable = {piece for piece, (*_, (_, parts)) in steps.items() if parts == [piece]}
        reachable |= {char for piece in vocabulary.ranks for char in piece}
        #: How the first and the last part of a piece grow: (rank of the next merge in the piece, part).
        self.firsts = {piece: [(rank, parts[0]) for rank, parts in steps[piece]] for piece in reachable & steps.keys()}
        self.lasts = {piece: [(rank, parts[-1]) for rank, parts in steps[piece]] for piece in self.firsts}
        self.shorter = {
            piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in reachable), "")
            for piece in reachable
        }
        self.longest = ahocorasick.Automaton()
        for piece in reachable:
            self.longest.add_word(piece, len(piece))
        self.longest.make_automaton()
        self.agree = WordTable(self._agree, most=100_000, longest=2)
        self.words = WordTable(self._packed, most=100_000)

    def _agree(self, pair: tuple[str, str]) -> bool:
        """Whether two pieces stay apart when their text is merged again from characters.

        Only a merge across their border could change them, so just the parts
        beside it are followed, in the order in which the merges would happen.
        """
        lasts = self.lasts.get(pair[0], [(NEVER, pair[0])])
        firsts = self.firsts.get(pair[1], [(NEVER, pair[1])])
        i = j = 0
        while True:
            (left_rank, left), (right_rank, right) = lasts[i], firsts[j]
            across = self.vocabulary.ranks.get(left + right, NEVER)
            if across < left_rank and across <= right_rank:
                return False
            if left_rank == right_rank == NEVER:
                return True
            if left_rank <= right_rank:
                i += 1
            else:
                j += 1

    def split(self, word: str) -> list[str]:
        """The pieces of a word; characters without a piece stand alone."""
        lengths = [1] * len(word)
        for end, length in self.longest.iter(word):
            lengths[end - length + 1] = length  # ends ascend, so the longest match comes last
        failed = bytearray(len(word) + 1)
        taken: list[str] = []
        at, piece = 0, word[: lengths[0]]
        while True:
            end = at + len(piece)
            if not failed[end] and (not taken or self.agree[taken[-1], piece]):
                taken.append(piece)
                if end == len(word):
                    return taken
                at, piece = end, word[end : end + lengths[end]]
            elif shorter := self.shorter.get(piece):
                piece = shorter
            else:
                failed[at] = 1
                piece = taken.pop()
                at -= len(piece)

    def _packed(self, word: str) -> bytes:
        ids = self.vocabulary.ids
        out = array("I")
        for piece in self.split(word):
            if piece in ids:
                out.append(ids[piece])
            else:
                out.extend(self.vocabulary.units(piece))
        return out.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids with begin and end, packed as unsigned 32-bit integers."""
        begin, end = (array("I", [i]).tobytes() for i in (self.vocabulary.begin, self.vocabulary.end))
        if not text:
            return begin + end
        words = self.pattern.findall(" " + text.replace("▁", " "))
        return begin + b"".join(map(self.words.__getitem__, words)) + end


class Decoder:
    """Turns packed ids into text."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.bytes = np.frombuffer(b"".join(vocabulary.surfaces), np.uint8)
        self.sizes = np.array([len(surface) for surface in vocabulary.surfaces])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: bytes) -> str:
        """The text of the ids, without the space that encoding put in front."""
        pieces = np.frombuffer(ids, np.uint32)
        sizes = self.sizes[pieces]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[pieces] - ends + sizes, sizes)
        return self.bytes[at].tobytes().removeprefix(b" ").decode(errors="replace")


def encode_and_decode(docs: DataFrame, model: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes every whole text and decodes the ids again.

    Returns ``key``, ``piece_ids`` (binary: little-endian unsigned 32-bit ids
    with begin and end) and ``decoded``.  A null text counts as empty and
    gives the begin and end ids only.  One row for each input row, repeated
    ones too; other columns are not read.  Tasks need nothing but their own
    rows, so a lost one is simply run again.
    """
    vocabulary = load_vocabulary(model)

    def start():
        encoder = once_per_worker(BacktrackingEncoder, vocabulary.digest, lambda: BacktrackingEncoder(vocabulary))

        decoder = Decoder(vocabulary)

        def convert(batch):
            ids = [encoder.encode(value) for value in texts_of(batch.column(1))]
            return {
                key: batch.column(0),
                "piece_ids": ids,
                "decoded": [decoder.decode(one) for one in ids],
            }

        return convert

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), start, f"`{key}` {kind}, piece_ids binary, decoded string")
