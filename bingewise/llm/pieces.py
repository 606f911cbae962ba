"""SentencePiece encoding and decoding with forward states shared by prefixes.

White space becomes the mark that starts a word, and no piece reaches across
that mark, so marked words are encoded one by one. Where no piece holds two
neighbouring characters, such as a letter and a comma, a word is cut further, so
that its parts are known from other words. The distinct new parts of a batch are
sorted, which is the depth-first order of their trie: each keeps the forward
states of the prefix it shares with the one before.

The vocabulary merges pieces by rank. A sequence of pieces is what the merges
yield exactly when this holds for each pair of neighbours, so every prefix has
one last piece, and the forward pass stores that piece instead of a best sum of
scores. Following the states back gives the pieces of the word.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from bingewise.llm.mapping import map_texts

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
MAX_CACHED = 300_000  # entries per table, in every Python worker
TAIL = 5


class Pieces:
    """The vocabulary of a model, and the encoding of marked words."""

    def __init__(self, model: bytes):
        source = SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        special = [source.is_control(i) or source.is_unknown(i) or source.is_byte(i) for i in range(size)]
        self.text = [source.id_to_piece(i) for i in range(size)]
        self.ids = {piece: i for i, piece in enumerate(self.text) if not special[i]}
        self.score = [source.get_score(i) for i in range(size)]
        self.bytes = {int(self.text[i][1:-1], 16): i for i in range(size) if source.is_byte(i)}
        self.raw = [piece.replace(MARK, " ").encode() for piece in self.text]
        for value, i in self.bytes.items():
            self.raw[i] = bytes([value])
        # Lengths of the longer pieces by their last characters; those of all pieces are added when asked for.
        self.long: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > TAIL:
                self.long.setdefault(piece[-TAIL:], set()).add(len(piece))
        self.lengths: dict[str, tuple[int, ...]] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}
        # Ids are kept as packed numbers of four bytes, which take little room and are joined at once.
        self.packed = {piece: i.to_bytes(4, sys.byteorder) for piece, i in self.ids.items()}
        self.known: dict[str, bytes] = {}
        # Neighbouring characters that some piece holds; no merge reaches across any others.
        self.joints = {piece[at : at + 2] for piece in self.ids for at in range(len(piece) - 1)}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-ranked neighbours until none is left."""
        parts = list(text)
        while True:
            pairs = [
                (-self.score[i], at) for at in range(len(parts) - 1)
                if (i := self.ids.get(parts[at] + parts[at + 1])) is not None
            ]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the text of two pieces yields just these; remembered in ``neighbours``."""
        if len(self.neighbours) >= MAX_CACHED:
            self.neighbours.clear()
        pair = (left, right)
        found = self.neighbours[pair] = self.merged(left + right) == [x for x in pair if x]
        return found

    def lengths_at(self, tail: str) -> tuple[int, ...]:
        """Lengths that a piece may have behind which the text is ``tail``, the longest first."""
        if len(self.lengths) >= MAX_CACHED:
            self.lengths.clear()
        short = (size for size in range(len(tail), 0, -1) if size == 1 or tail[-size:] in self.ids)
        found = self.lengths[tail] = (*sorted(self.long.get(tail, ()), reverse=True), *short)
        return found

    def parts(self, word: str) -> list[str]:
        """The word cut wherever no piece can span two characters: its parts are encoded independently."""
        joints = self.joints
        cuts = [at for at, pair in enumerate(map(add, word, word[1:]), 1) if pair not in joints]
        return [word[start:end] for start, end in zip([0, *cuts], [*cuts, len(word)], strict=True)] if cuts else [word]

    def encode_words(self, words: Iterable[str]) -> None:
        """Add the encodings of distinct marked words to ``known``."""
        ids, packed, lengths, neighbours = self.ids, self.packed, self.lengths, self.neighbours
        before, last = "", [""]  # last[i]: the last piece of the first i characters
        for word in sorted(words):
            shared = 0
            for old, new in zip(before, word, strict=False):
                if old != new:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                tail = word[end - TAIL if end > TAIL else 0 : end]
                for size in lengths.get(tail) or self.lengths_at(tail):
                    if size > end:
                        continue
                    piece = word[end - size : end]
                    if size > TAIL and piece not in ids:
                        continue
                    left = last[end - size]
                    follows = neighbours.get((left, piece))
                    if follows is None:
                        follows = self.may_follow(left, piece)
                    if follows:
                        last.append(piece)
                        break
            found, at = [], len(word)
            while at:
                found.append(last[at])
                at -= len(last[at])
            found.reverse()
            self.known[word] = b"".join([packed.get(piece) or self.bytes_of(piece) for piece in found])
            before = word

    def bytes_of(self, piece: str) -> bytes:
        """The packed ids of the bytes of a character that the vocabulary lacks."""
        return b"".join(self.bytes[value].to_bytes(4, sys.byteorder) for value in piece.encode())

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text; none for a null or empty one."""
        marked = [WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        unseen = {word for words in marked for word in words if word not in self.known}
        if len(self.known) + len(unseen) > MAX_CACHED:
            self.known.clear()
            unseen = {word for words in marked for word in words}
        parts = {word: self.parts(word) for word in unseen}
        self.encode_words({part for found in parts.values() for part in found if part not in self.known})
        for word, found in parts.items():
            if len(found) > 1:
                self.known[word] = b"".join(map(self.known.__getitem__, found))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in marked]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids, without the space that encoding puts first."""
        return b"".join(map(self.raw.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    """The vocabulary with what it has encoded, which a worker keeps from task to task."""
    return Pieces(model)


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``text`` replaced by its piece ``ids``.

    The file is a byte-fallback model that keeps its text as it is; it is read
    here and sent to the tasks. A null or empty text has no ids.
    """
    model = _read(model_file)
    return map_texts(docs, "ids", "array<int>", pa.list_(pa.int32()), lambda: _pieces(model).encode)


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``ids`` replaced by the ``text`` they stand for; null ids give an empty text.

    A text that itself contains the word mark comes back with a space for it.
    """
    model = _read(model_file)

    def start() -> Callable:
        pieces = _pieces(model)
        return lambda rows: [pieces.decode(ids or []) for ids in rows]

    named = encoded.drop("text").withColumnRenamed("ids", "text")
    return map_texts(named, "decoded", "string", pa.string(), start).withColumnRenamed("decoded", "text")
