"""Removal of long passages that an earlier document already has.

A window is ``window`` consecutive words of one document.  A word goes if a window
that covers it also starts in a document with a smaller id.  Only a small part of
all windows repeats, so two cheap passes find that part before anything exact is
grouped:

1. Each partition counts its windows in a count-min sketch and the sketches are
   added up.  A window is counted at its *anchor*, the least hash of the short
   word runs inside it.  Equal windows have equal anchors, so the merged sketch
   may overestimate how often a window occurs and never underestimates it.
2. Windows whose estimate is two or more, and no others, are grouped exactly by a
   96-bit hash to find the first document of each.

The first document of each window owns it.  A document needs only the list of
windows that it owns: its other repeated windows belong to earlier documents.
So the answer to a window that a third of all documents share is one row, and no
task ever holds the documents of a window.

The sketch has a fixed size (``2 * 2**row_bits`` bits, 32 MB by default) that is
broadcast.  On a corpus that overfills it more windows reach the exact pass; the
result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebandit.llm.words import IS_SEPARATOR, Words, blocks, rolling_hash, rolling_min, scramble, string_array, words_of

WINDOW = 50
ANCHOR_WORDS = 12
ROW_BITS = 27
#: One odd multiplier for each row of the sketch.
SKETCH_ROWS = (np.uint64(0x9FB21C651E98DF25), np.uint64(0xC2B2AE3D27D4EB4F))
_FLUSH = 4_000_000


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start word, text and anchor of each window of a block."""
    count = len(words.hashes) - window + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64)
    short = min(ANCHOR_WORDS, window)
    anchors = rolling_min(rolling_hash(words.hashes, short), window - short + 1)
    text = words.text_of_word()
    start = np.flatnonzero(text[:count] == text[window - 1 :])
    return start, text[start], anchors[start]


def _cells(anchors: np.ndarray, row_bits: int) -> list[np.ndarray]:
    shift = np.uint64(64 - row_bits)
    return [(((anchors * m) >> shift) + np.uint64(r << row_bits)).astype(np.int64) for r, m in enumerate(SKETCH_ROWS)]


def _is_repeated(anchors: np.ndarray, bits: np.ndarray, row_bits: int) -> np.ndarray:
    found = np.ones(len(anchors), bool)
    for cell in _cells(anchors, row_bits):
        found &= (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
    return found


def repeated_cells(docs: DataFrame, window: int = WINDOW, row_bits: int = ROW_BITS) -> np.ndarray:
    """Merge the partitions' sketches; returns one bit for each cell, set where the count is two or more."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flushed() -> pa.RecordBatch:
            cells, n = np.unique(np.concatenate(_cells(np.concatenate(held), row_bits)), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

        for batch in batches:
            for block in blocks(batch.column("text")):
                _, text, anchors = _windows(words_of(block.data, block.offsets), window)
                if len(text):
                    # A document counts each of its anchors once.
                    new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])])
                    text, anchors = text[new], anchors[new]
                    _, once = np.unique(scramble(text.astype(np.uint64)) ^ anchors, return_index=True)
                    held.append(anchors[once])
            if sum(map(len, held)) > _FLUSH:
                yield flushed()
        if held:
            yield flushed()

    cells = docs.where("doc_id is not null").select("text").mapInArrow(sketch, "cell bigint, n bigint")
    merged = cells.groupBy("cell").agg(F.sum("n").alias("n")).where("n >= 2").select((F.col("cell") + 1).alias("cell"))
    maps = merged.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    bits = np.zeros(len(SKETCH_ROWS) << row_bits >> 3, np.uint8)
    for row in maps.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        at = (row["bucket"] - 1) * len(part)
        bits[at : at + len(part)] = part[: len(bits) - at]
    return bits


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, row_bits: int = ROW_BITS) -> DataFrame:
    """Remove the words of ``docs`` (doc_id, text) covered by a window that starts in an earlier document too.

    Returns doc_id, n_words, n_removed and text: the kept words joined by one space.
    Windows are judged on the input, not on what is left.  A null or empty text has
    no words and gives an empty text.  Rows without a doc_id are returned whole and
    don't count as a source; rows that share a doc_id count as one document.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    bits = spark.sparkContext.broadcast(repeated_cells(docs, window, row_bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                words = words_of(block.data, block.offsets)
                start, text, anchors = _windows(words, window)
                keep = _is_repeated(anchors, bits.value, row_bits)
                start, text = start[keep], text[keep]
                if len(start):
                    key = rolling_hash(words.hashes, window)[start].view(np.int64)
                    check = (rolling_hash(words.hashes, window, seed=0x5851F42D4C957F2D)[start] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(check), pa.array(ids[block.first + text].astype(np.int64))], ["key", "check", "doc_id"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            owned = batch.column("owned")
            for block in blocks(batch.column("text")):
                words = words_of(block.data, block.offsets)
                start, text, anchors = _windows(words, window)
                keep = _is_repeated(anchors, bits.value, row_bits) & known[block.first + text]
                start, text = start[keep], text[keep]
                removed = np.zeros(len(words.starts), bool)
                if len(start):
                    lists = owned.slice(block.first, block.stop - block.first)
                    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                    own = scramble(np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)) ^ lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                    other = ~np.isin(scramble(text.astype(np.uint64)) ^ rolling_hash(words.hashes, window)[start], own)
                    edge = np.zeros(len(removed) + 1, np.int64)
                    edge[start[other]] += 1
                    edge[start[other] + window] -= 1
                    removed = np.cumsum(edge[:-1]) > 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, block.stop - block.first),
                        pa.array(np.diff(words.first)),
                        pa.array(np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])),
                        kept_text(block.data, block.offsets, words, ~removed),
                    ],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    first = docs.where("doc_id is not null").mapInArrow(candidates, "key bigint, check int, doc_id bigint").groupBy("key", "check").agg(F.min("doc_id").alias("doc_id"))
    owned = first.groupBy("doc_id").agg(F.collect_list("key").alias("owned"))
    return docs.join(owned, "doc_id", "left").select("doc_id", "text", "owned").mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def kept_text(data: np.ndarray, offsets: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text of a block, joined by one space."""
    starts, ends, text = words.starts[keep], words.ends[keep], words.text_of_word()[keep]
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    between = ends[:-1][text[1:] == text[:-1]]
    data = np.where(IS_SEPARATOR[data], np.uint8(0x20), data)
    inside[between] = True
    return string_array(data[inside], np.concatenate([[0], np.cumsum(inside)])[offsets])
