"""Token ids of whole texts, with each distinct word encoded once.

Texts are cut into pieces at places that no token spans: before white space that follows
something else, and before ASCII punctuation that follows an ASCII letter. Most pieces
recur, so a worker looks their ids up and gives the tokeniser only those that it hasn't seen.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from orderly.llm.words import kept_in_worker, ragged_take

# Distinct pieces whose token ids a Python worker remembers. When there are more, it keeps
# the half that was needed most.
CACHED_PIECES = 400_000
# Text bytes to encode at once; their pieces and ids take some 20 times that.
ENCODED_BYTES = 2 << 20

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [9, 10, 13, 32])
_LETTER = (_BYTES >= 65) & (_BYTES <= 90) | (_BYTES >= 97) & (_BYTES <= 122)
_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
_PUNCTUATION = _VISIBLE & ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57))
# First bytes of the characters among which Unicode has more white space.
_SPACE_LEADS = np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: visible Latin-1
    characters for themselves, the others for those from U+0100 on, in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + n) for n, b in enumerate(others)}


_LETTERS = byte_letters()


def cut_pieces(texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Pieces of all ``texts``, which have no nulls, and each text's offsets in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    if first == last:
        return np.zeros(len(texts) + 1, np.int64), pa.array([], pa.string())
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    ended = _VISIBLE[data]
    # The last byte of a longer character, unless that may be white space.
    wide = data >= 0x80
    wide[1:] &= ~_SPACE_LEADS[data[:-1]]
    wide[2:] &= ~_SPACE_LEADS[data[:-2]]
    ended |= wide
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _SPACE[data[1:]] & ended[:-1] | _PUNCTUATION[data[1:]] & _LETTER[data[:-1]]
    cut[offsets - first] = True
    cuts = np.flatnonzero(cut).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
    return np.searchsorted(cuts, offsets - first), pieces


class PieceTokenizer:
    """Encodes texts as the ``tokenizers`` definition does, without special tokens: control
    strings in a text are ordinary text.

    The tokeniser must end a token wherever :func:`cut_pieces` cuts, as those do that first
    split a text into words, numbers and punctuation.
    """

    def __init__(self, definition: str, cached: int = CACHED_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread per task, as Spark counts
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.spell = self._spelling()
        self.cached = cached
        self.known: dict[str, int] = {}
        self.ids, self.ends, self.uses = np.empty(1 << 20, np.uint32), np.zeros(1, np.int64), np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the offsets of each text in them. A null text has none."""
        offsets, pieces = cut_pieces(pc.fill_null(texts, ""))
        if not len(pieces):
            return np.empty(0, np.uint32), offsets
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [p for p in distinct if p not in self.known]
        if self.known and len(self.known) + len(new) > self.cached:
            self._keep_frequent()
            new = [p for p in distinct if p not in self.known]
        self._learn(new)
        numbers = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        self.uses[numbers] += 1
        ids, ends = ragged_take(self.ids, self.ends, numbers[coded.indices.to_numpy()])
        return ids, ends[offsets]

    def _learn(self, new: list[str]) -> None:
        lists = [self._ids_of(p) for p in new]
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        used = int(self.ends[-1])
        ends = used + np.cumsum(lengths)
        while len(ends) and ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[used:used + int(lengths.sum())] = np.fromiter(chain.from_iterable(lists), np.uint32)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ends = np.concatenate([self.ends, ends])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])

    def _keep_frequent(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:self.cached // 2])
        kept = kept[self.uses[kept] > 1]
        names = list(self.known)
        self.known = {names[n]: i for i, n in enumerate(kept.tolist())}
        ids, self.ends = ragged_take(self.ids, self.ends, kept)
        self.ids = np.concatenate([ids, np.empty(1 << 20, np.uint32)])
        self.uses = self.uses[kept] // 2

    def _ids_of(self, piece: str) -> list[int]:
        if self.spell:
            word = piece[1:] if piece[0] == " " else piece
            if word.isalpha() and (word.isascii() or max(word) < "Ā"):
                return [t.id for t in self.tokenizer.model.tokenize(self.spell(piece, word))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _spelling(self) -> Callable[[str, str], str] | None:
        """How the vocabulary spells a word of Latin-1 letters, with which the model can be asked
        directly in half the time; ``None`` if it is neither of the usual ways."""
        def as_written(piece: str, word: str) -> str:
            return piece.encode().decode("latin-1").translate(_LETTERS)

        def lower_case(piece: str, word: str) -> str:
            return word.lower().encode().decode("latin-1").translate(_LETTERS)

        every = "".join(c for c in map(chr, range(0x100)) if c.isalpha())
        probes = [*every, *(" " + c for c in every), *(every[n:n + 7] for n in range(len(every))), " Latin", "LATIN"]
        for spell in (as_written, lower_case):
            if all([t.id for t in self.tokenizer.model.tokenize(spell(p, p.strip(" ")))]
                   == self.tokenizer.encode(p, add_special_tokens=False).ids for p in probes):
                return spell
        return None


def piece_tokenizer(definition: str, cached: int = CACHED_PIECES) -> PieceTokenizer:
    """One per Python worker, which keeps what it has learned from task to task."""
    return kept_in_worker((definition, cached), lambda: PieceTokenizer(definition, cached))


def broadcast_definition(df: DataFrame, path: str) -> Broadcast:
    """A tokeniser's JSON file, read once here and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
