"""Exact copies of whole texts, found in compressed tries.

* Texts are dealt out by ranges of their leading characters.  The range limits adapt to
  the texts: where many begin alike, a limit reaches past what they share.
* Every task first inserts its own texts into a trie.  A text that it has already seen
  with a smaller id is a copy, whatever other tasks hold, and isn't shuffled.
* Each range is then inserted into a trie, whose terminals hold the least id of a text.
  Rows arrive in text order, so a full trie can be left behind and memory stays bounded.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebandit.session import cut_lineage

#: Bytes of text that one trie holds before it is left behind.
TRIE_BYTES = 1 << 24
#: A limit between ranges has at most so many bytes; texts that are alike beyond share a range.
LIMIT_BYTES = 1 << 12
#: At most so many limits are chosen, from evenly spread candidates.
MAX_LIMITS = 1 << 15
_LIMITS_PER_BLOCK = 32
_BLOCK_BYTES = 1 << 23
#: Ends every text in a trie.  It never occurs in UTF-8, so no text is the beginning of another.
_END = b"\xff"


def _shared_length(a: bytes, b: bytes, at: int = 0) -> int:
    """How many first bytes of ``a`` stand in ``b`` from position ``at``."""
    low, high = 0, len(a)
    while low < high:
        middle = (low + high + 1) // 2
        if b.startswith(a[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie of whole texts; every terminal holds the least id of its text."""

    def __init__(self) -> None:
        self.root: dict = {}
        self.least: list[int] = []
        self.times: list[int] = []
        self.size = 0

    def insert(self, text: bytes, doc_id: int) -> int:
        """Add a text and return the least id it has had so far, this one included."""
        text += _END
        node, at = self.root, 0
        while (edge := node.get(text[at])) is not None:
            label, below = edge
            if not text.startswith(label, at):
                same = _shared_length(label, text, at)
                edge[0], edge[1] = label[:same], {label[same]: [label[same:], below]}
                node, at = edge[1], at + same
                break
            if isinstance(below, int):
                self.times[below] += 1
                self.least[below] = min(self.least[below], doc_id)
                return self.least[below]
            node, at = below, at + len(label)
        node[text[at]] = [text[at:], len(self.least)]
        self.size += len(text) - at
        self.least.append(doc_id)
        self.times.append(1)
        return doc_id

    def texts(self) -> Iterator[tuple[bytes, int, int]]:
        """Every text with its least id and how often it was inserted."""
        todo = [(b"", self.root)]
        while todo:
            path, node = todo.pop()
            for label, below in node.values():
                if isinstance(below, int):
                    yield (path + label)[: -len(_END)], self.least[below], self.times[below]
                else:
                    todo.append((path + label, below))

    def repeated(self) -> TextTrie:
        """A new trie with the texts that were inserted several times, up to half a trie of them."""
        kept = TextTrie()
        for text, least, times in self.texts():
            if times > 1 and kept.size + len(text) < TRIE_BYTES // 2:
                kept.insert(text, least)
        return kept


def range_limits(texts: DataFrame) -> list[bytes]:
    """Where the ranges of ``texts`` (text) begin, in ascending order, the first one left out.

    Each task cuts blocks of its sorted texts into equal parts and names a cut by the
    shortest beginning that tells its two neighbours apart.  Blocks begin to count at
    different places, so their cuts don't all fall on the same quantiles.
    """

    def cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = set(), 0

        def cut() -> pa.RecordBatch:
            ordered = sorted(held)
            shift = crc32(b"".join(text[:64] for text in ordered[:100])) / 2**32
            at = {int(len(ordered) * (i + shift) / _LIMITS_PER_BLOCK) for i in range(_LIMITS_PER_BLOCK)} - {0}
            found = {ordered[i][: min(LIMIT_BYTES, _shared_length(ordered[i], ordered[i - 1]) + 1)] for i in at}
            return pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.binary())], ["start"])

        for batch in batches:
            for value in batch.column("text").cast(pa.binary()):
                text = value.as_py() or b""
                if text not in held:
                    held.add(text)
                    size += len(text)
                if size > _BLOCK_BYTES:
                    yield cut()
                    held, size = set(), 0
        if held:
            yield cut()

    found = cut_lineage(texts.select("text").mapInArrow(cuts, "start binary"), "range_limits")
    share = MAX_LIMITS / max(found.count(), MAX_LIMITS)
    evenly = F.pmod(F.xxhash64("start", F.monotonically_increasing_id()), F.lit(1 << 20)) < int(share * (1 << 20))
    return sorted({bytes(row["start"]) for row in found.where(evenly).distinct().collect()})


def mark_copies(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``is_copy``: whether a row with a smaller doc_id has the same text.

    A null text counts as empty.  Rows that share doc_id and text are no copies of each
    other, and rows without a doc_id neither are copies nor have any.  All other columns
    stay, but ``is_copy`` and ``text_range`` are names of this function's own.  A task that
    is repeated must see its rows in the same order, as it does when it reads files.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "is_copy", "text_range")]
    docs = docs.select("doc_id", *rest, F.coalesce("text", F.lit("")).alias("text"))
    limits = docs.sparkSession.sparkContext.broadcast(range_limits(docs))
    carried = T.StructType([docs.schema["doc_id"], *[docs.schema[c] for c in rest]])
    dealt = T.StructType([*carried, T.StructField("text", T.BinaryType()), T.StructField("is_copy", T.BooleanType()), T.StructField("text_range", T.IntegerType())])

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, trie = limits.value, TextTrie()
        for batch in batches:
            texts, copies, ranges = [], [], []
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                text = value.as_py()
                copy = doc_id is not None and trie.insert(text, doc_id) < doc_id
                copies.append(copy)
                texts.append(None if copy or doc_id is None else text)
                ranges.append(hash(doc_id) % (len(starts) + 1) if texts[-1] is None else bisect_right(starts, text))
                if trie.size > TRIE_BYTES:
                    trie = trie.repeated()
            columns = [batch.column(c) for c in carried.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary()), pa.array(copies, pa.bool_()), pa.array(ranges, pa.int32())], dealt.names)

    def within_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie()
        for batch in batches:
            copies = []
            for doc_id, value, known in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("is_copy").to_pylist()):
                text = value.as_py()
                if text is None:
                    copies.append(known)
                    continue
                least = trie.insert(text, doc_id)
                copies.append(least < doc_id)
                if trie.size > TRIE_BYTES:
                    # Only the last text can still come again.
                    trie = TextTrie()
                    trie.insert(text, least)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in carried.names], pa.array(copies, pa.bool_())], [*carried.names, "is_copy"])

    ranged = docs.mapInArrow(within_task, dealt).repartition("text_range").sortWithinPartitions("text", "doc_id")
    return ranged.mapInArrow(within_range, T.StructType([*carried, T.StructField("is_copy", T.BooleanType())]))
