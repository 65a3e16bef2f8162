"""Token ids of text pieces, each distinct piece encoded once per Python worker.

Tokenizers that never merge across certain boundaries give the same ids whether a
text is encoded whole or piece by piece.  Texts repeat their pieces, so the ids of a
piece are looked up and whole columns are put together with array operations.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A table starts afresh once it knows more pieces than this, unless its owner chose another number.
MAX_PIECES = 300_000
_SLICE_BYTES = 1 << 21

Ids = tuple[np.ndarray, np.ndarray]


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, piece: str) -> int:
        self[piece] = n = len(self)
        return n


def gather(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> Ids:
    """Concatenate the runs ``which`` of ``values``; run i lies between ``ends[i]`` and ``ends[i + 1]``.  Also returns the new ends."""
    first = ends[which]
    size = ends[which + 1] - first
    stop = np.concatenate([[0], np.cumsum(size)])
    return values[np.arange(stop[-1]) + np.repeat(first - stop[:-1], size)], stop


def run_ends(lists: list) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))])


def flat_ids(lists: list[list[int]]) -> Ids:
    ends = run_ends(lists)
    return np.fromiter(chain.from_iterable(lists), np.int32, int(ends[-1])), ends


def split_each(split: Callable[[str], list[str]], chunks: list[str]) -> tuple[list[str], np.ndarray]:
    parts = list(map(split, chunks))
    return list(chain.from_iterable(parts)), run_ends(parts)


class PieceTable:
    """Ids by piece; ``encode`` gives the ids of pieces not met before."""

    def __init__(self, encode: Callable[[list[str]], Ids], max_pieces: int = MAX_PIECES):
        self._encode, self.max_pieces = encode, max_pieces
        self.forget()

    def forget(self) -> None:
        self.number = _Numbers()
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def numbers(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(self.number.__getitem__, pieces), np.int32, len(pieces))

    def learn(self) -> list[str]:
        """Encode the pieces that were numbered since the last call, and return them."""
        new = list(islice(reversed(self.number), len(self.number) - len(self.ends) + 1))[::-1]
        if new:
            ids, ends = self._encode(new)
            self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, self.ends[-1] + ends[1:]])
        return new

    def rows(self, pieces: list[str]) -> Ids:
        if len(self.number) > self.max_pieces:
            self.forget()
        which = self.numbers(pieces)
        self.learn()
        return gather(self.ids, self.ends, which)


class TextEncoder:
    """Encodes string columns to lists of ids.

    A text is cut before its spaces into chunks, and ``split`` cuts many chunks into the
    pieces that ``encode`` knows; it returns all pieces and where each chunk's end.  The
    ids of whole chunks are kept as well.  No piece
    may begin with a space that follows other white space; such texts are therefore cut
    only where white space begins.
    """

    def __init__(self, split: Callable[[list[str]], tuple[list[str], np.ndarray]], encode: Callable[[list[str]], Ids], cut_at_white_space: Callable[[str], list[str]], max_pieces: int = MAX_PIECES):
        self._split, self._cut = split, cut_at_white_space
        self._pieces = PieceTable(encode, max_pieces)
        self._chunks = PieceTable(self._encode_chunks, max_pieces)
        self._open = np.zeros(0, bool)

    def _encode_chunks(self, keys: list[str]) -> Ids:
        # A key that begins with a space is the chunk after that space; any other has lost its own.
        pieces, ends = self._split([key[1:] if key[:1] == " " else " " + key for key in keys])
        ids, piece_ends = self._pieces.rows(pieces)
        return ids, piece_ends[ends]

    def _slice(self, texts: list[str]) -> pa.Array:
        if len(self._chunks.number) > self._chunks.max_pieces:
            self._chunks.forget()
            self._open = np.zeros(0, bool)
        which = []
        for text in texts:
            first, *rest = text.split(" ")
            which.append(self._chunks.numbers([" " + first, *rest]))
        self._note_open(self._chunks.learn())
        for i, numbers in enumerate(which):
            if self._open[numbers[:-1]].any():
                which[i] = self._chunks.numbers([" " + chunk for chunk in self._cut(texts[i])])
        self._note_open(self._chunks.learn())
        ids, ends = gather(self._chunks.ids, self._chunks.ends, np.concatenate(which))
        return pa.ListArray.from_arrays(pa.array(ends[run_ends(which)].astype(np.int32)), pa.array(ids))

    def _note_open(self, keys: list[str]) -> None:
        """Remember which chunks end in white space, so that a space after them can't begin a chunk."""
        self._open = np.concatenate([self._open, np.fromiter((key == "" or key != " " and key[-1].isspace() for key in keys), bool, len(keys))])

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; a null text counts as empty."""
        texts = pc.fill_null(texts, "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        out, first = [], 0
        while first < len(texts):
            begun = sizes[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(sizes, begun + _SLICE_BYTES, "right")))
            out.append(self._slice(texts.slice(first, stop - first).to_pylist()))
            first = stop
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))
