"""Token counts by merging many words at once in numpy arrays.

The words of a batch of texts that are not yet known lie end to end in one
array of symbols.  Each step finds the best-ranked pair of every word and
merges it, in all words at once, until no word has a pair left; a word's
count is the number of symbols that survive.  Counting needs no pieces.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from farebox.llm.batches import map_batches, once_per_worker, texts_of
from farebox.llm.vocabulary import PieceVocabulary, load_vocabulary

NO_MERGE = np.iinfo(np.int32).max
LAST_CODE_POINT = 0x10FFFF


class MergeCounter:
    """Counts the tokens of words; one for each worker."""

    def __init__(self, vocabulary: PieceVocabulary, most: int = 300_000):
        ranks = vocabulary.ranks
        symbols = {piece: i for i, piece in enumerate(ranks)}
        for char in {char for piece in ranks for char in piece}:
            symbols.setdefault(char, len(symbols))
        self.width = len(symbols) + 1  # one more for characters that no piece has
        self.symbol_of = np.full(LAST_CODE_POINT + 1, self.width - 1, np.int32)
        for piece, i in symbols.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        pairs = sorted(
            (symbols[piece[:n]] * self.width + symbols[piece[n:]], rank)
            for piece, rank in ranks.items()
            for n in range(1, len(piece))
            if piece[:n] in symbols and piece[n:] in symbols
        )
        self.pairs = np.array([pair for pair, _ in pairs] + [np.iinfo(np.int64).max])
        self.merged = np.array([rank for _, rank in pairs] + [NO_MERGE], np.int32)  # a piece's symbol is its rank
        self.alone = vocabulary.ids
        self.pattern = vocabulary.word_pattern()
        self.counts: dict[str, int] = {}
        self.most = most

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two symbols merge, NO_MERGE if they never do."""
        pair = left.astype(np.int64) * self.width + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_MERGE)

    def count_words(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word (none may be empty)."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.symbol_of[points]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        counts = np.zeros(len(words), np.int64)
        bytes_alone = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        found = np.unique(points)
        known = np.array([chr(point) in self.alone for point in found], bool)
        weight = np.where(known[np.searchsorted(found, points)], 1, bytes_alone)
        rank = self._pair_ranks(symbols, word)
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, first)
            size = np.diff(np.r_[first, len(word)])
            if (done := best == NO_MERGE).any():
                counts[word[first[done]]] = np.add.reduceat(weight, first)[done]
                going = np.repeat(~done, size)
                symbols, word, weight, rank = (x[going] for x in (symbols, word, weight, rank))
                if not len(symbols):
                    break
                best, size = best[~done], size[~done]
            at = self._merge_at(symbols, word, rank, np.repeat(best, size))
            symbols[at], weight[at] = rank[at], 1
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            moved = at - np.arange(len(at))  # where merged symbols stand once their right halves are gone
            symbols, word, weight, rank = (x[stay] for x in (symbols, word, weight, rank))
            for touched in (moved, moved[moved > 0] - 1):
                inner = touched[touched < len(symbols) - 1]
                same = word[inner] == word[inner + 1]
                rank[touched] = NO_MERGE
                rank[inner[same]] = self.rank(symbols[inner[same]], symbols[inner[same] + 1])
        return counts

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """For each symbol the rank of its pair with the next one of the word."""
        rank = np.full(len(symbols), NO_MERGE, np.int32)
        rank[:-1] = np.where(word[1:] == word[:-1], self.rank(symbols[:-1], symbols[1:]), NO_MERGE)
        return rank

    def _merge_at(self, symbols, word, rank, best) -> np.ndarray:
        """Where to merge now: every place of each word's best pair, from the left.

        Merging one place may open a pair that ranks before the remaining
        places; such a word merges its leftmost place only.
        """
        at = np.flatnonzero(rank == best)
        run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
        offset = np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))
        at = at[offset % 2 == 0]  # of overlapping pairs every other one
        new = rank[at]
        last = len(symbols) - 1
        opened = np.full(len(at), NO_MERGE, np.int32)
        right = np.minimum(at + 2, last)
        inside = (at + 2 <= last) & (word[right] == word[at])
        opened[inside] = self.rank(new[inside], symbols[right[inside]])
        left = np.maximum(at - 1, 0)
        inside = (at > 0) & (word[left] == word[at])
        before = symbols[left]
        after_merge = np.r_[False, np.diff(at) == 2] & inside
        before[after_merge] = new[np.flatnonzero(after_merge) - 1]
        opened[inside] = np.minimum(opened[inside], self.rank(before[inside], new[inside]))
        leftmost = np.r_[True, word[at[1:]] != word[at[:-1]]]
        hasty = np.zeros(word[-1] + 1, bool)
        hasty[word[at[opened < new]]] = True
        return at[leftmost | ~hasty[word[at]]]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text, without begin and end."""
        split = [self.pattern.findall(" " + text.replace("▁", " ")) if text else [] for text in texts]
        new = list(set().union(*split) - self.counts.keys())
        if len(self.counts) + len(new) > self.most:
            self.counts.clear()
            new = list(set().union(*split))
        self.counts.update(zip(new, self.count_words(new).tolist() if new else []))
        return [sum(map(self.counts.__getitem__, words)) for words in split]


def in_parts(texts, size: int = 2_000_000):
    """Lists of consecutive texts of about so many characters together."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def count_tokens(docs: DataFrame, model: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of every whole text, without begin, end or special ones.

    Returns ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``, one row for each
    input row.  A null or empty text has no bytes and no tokens.  Other
    columns are not read.
    """
    vocabulary = load_vocabulary(model)

    def start():
        counter = once_per_worker(MergeCounter, vocabulary.digest, lambda: MergeCounter(vocabulary))

        def convert(batch):
            n_bytes, n_tokens = [], []
            for part in in_parts(texts_of(batch.column(1))):
                n_bytes += [len(one.encode()) for one in part]
                n_tokens += counter.count(part)
            return {key: batch.column(0), "n_bytes": n_bytes, "n_tokens": n_tokens}

        return convert

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), start, f"`{key}` {kind}, n_bytes long, n_tokens long")
