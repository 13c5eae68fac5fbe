"""Merge-type (BPE) SentencePiece vocabularies as plain tables."""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

SPACE = "▁"

#: Words keep the spaces before them: runs of Latin letters or of others; anything else in a line; whole texts.
WORDS = [
    re.compile(" *(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[^A-Za-zÀ-ÖØ-öø-ɏ \n]+)| +|\n"),
    re.compile(" *[^ \n]+| +|\n"),
    re.compile(" *[^ ]+| +"),
    re.compile(r"[\s\S]+"),
]


@dataclass(frozen=True)
class PieceVocabulary:
    """What encoding and decoding need of a model; spaces stand as spaces.

    digest: identifies the model.  ranks: mergeable pieces and their order of merging, best first.
    ids: the id of each mergeable piece.  byte_ids: the ids of the 256 bytes.
    surfaces: what each id decodes to.  begin, end: ids around a document.
    """

    digest: str
    ranks: dict[str, int]
    ids: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin: int
    end: int

    def word_pattern(self) -> re.Pattern:
        """Splits texts into words that no piece reaches across.

        The finest of WORDS under which every piece stays whole.  Whether one
        of them splits between two characters depends on these two alone.
        """
        return next(words for words in WORDS if all(len(words.findall(p)) == 1 for p in self.ranks))

    def units(self, char: str) -> list[int]:
        """The ids of a character that no merge has taken up."""
        if char in self.ids:
            return [self.ids[char]]
        return [self.byte_ids[byte] for byte in char.encode()]


def load_vocabulary(path: str | None = None) -> PieceVocabulary:
    """Reads a model file; by default piece_bpe_32k.model in $TOKENIZER_DIR.

    Refuses models that rewrite texts beyond a space in front, or that lack
    byte fallback: their encoding needs more than merges.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        content = file.read()
    model = SentencePieceProcessor(model_proto=content)
    probe = " ﬁ  Å\t½ "
    if model.normalize(probe).replace(SPACE, " ") != " " + probe:
        raise ValueError(f"{path} normalises texts; only models that keep them are supported")
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    byte_ids = [i for i in range(size) if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte fallback")
    byte_ids.sort(key=lambda i: int(pieces[i][1:-1], 16))
    silent = {i for i in range(size) if model.is_control(i)}
    plain = [
        i for i in range(size) if i not in silent and not model.is_byte(i) and not model.is_unknown(i)
    ]
    text = {i: pieces[i].replace(SPACE, " ") for i in plain}
    surfaces = [b"" if i in silent else text.get(i, " ⁇ ").encode() for i in range(size)]
    for byte, i in enumerate(byte_ids):
        surfaces[i] = bytes([byte])
    ordered = sorted(plain, key=lambda i: (-model.get_score(i), i))
    return PieceVocabulary(
        digest=hashlib.sha256(content).hexdigest(),
        ranks={text[i]: rank for rank, i in enumerate(ordered)},
        ids={piece: i for i, piece in text.items()},
        byte_ids=byte_ids,
        surfaces=surfaces,
        begin=model.bos_id(),
        end=model.eos_id(),
    )


class WordTable(dict):
    """Remembers results by word, and forgets all when it holds ``most`` of them."""

    def __init__(self, compute, most: int = 200_000, longest: int = 64):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, word):
        result = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = result
        return result
