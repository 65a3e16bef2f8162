"""A token file format with direct access to every id.

Ids are stored as directly addressable codes.  An id is cut into 8-bit chunks, low
chunk first.  Level 0 holds the first chunk of every id, level 1 the second chunk of
those that have one, and so on.  A continuation bitmap per level tells which ids go
on, and a rank directory counts the set bits before every 64th position, so the place
of an id's next chunk is one lookup and one bit count away.  Any id can be read
without decoding those around it.

A store is a Parquet table of segments in ascending doc_id order.  Each segment holds
whole documents; each document ends with ``END_ID`` unless the caller chose another.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebandit.llm.pieces import Ids, TextEncoder, flat_ids

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEGMENT_IDS = 1 << 18

LEVELS = "array<struct<chunks: binary, more: binary, ranks: binary>>"
SEGMENTS = f"part int, segment int, n_ids bigint, doc_ids array<bigint>, doc_ends array<bigint>, levels {LEVELS}"
_LEVEL_TYPE = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_SEGMENT_TYPE = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())), ("levels", pa.list_(_LEVEL_TYPE))])


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Write ids as levels of chunks, continuation bitmaps and rank directories."""
    levels, rest = [], ids.astype(np.uint32)
    while not levels or len(rest):
        goes_on = rest > 0xFF
        more = np.packbits(goes_on, bitorder="little")
        more = np.concatenate([more, np.zeros(-len(more) % 8, np.uint8)])
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(more.view("<u8")), dtype=np.uint32)])[:-1]
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": more.tobytes(), "ranks": before.astype("<u4").tobytes()})
        rest = rest[goes_on] >> np.uint32(8)
    return levels


def take(levels: list[dict[str, bytes]], places: np.ndarray) -> np.ndarray:
    """Read the ids at ``places`` of a segment, touching no others."""
    out, at, which = np.zeros(len(places), np.uint32), np.asarray(places, np.int64), np.arange(len(places))
    for n, level in enumerate(levels):
        if not len(at):
            break
        more, ranks = np.frombuffer(level["more"], "<u8"), np.frombuffer(level["ranks"], "<u4")
        out[which] |= np.frombuffer(level["chunks"], np.uint8)[at].astype(np.uint32) << np.uint32(8 * n)
        word, bit = more[at >> 6], (at & 63).astype(np.uint64)
        goes_on = (word >> bit) & np.uint64(1) == 1
        at, which, word, bit = at[goes_on], which[goes_on], word[goes_on], bit[goes_on]
        at = ranks[at >> 6].astype(np.int64) + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
    return out


#: The tokenizer's own split pattern.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters that the tokenizer's normaliser only turns to lower case, one for one.
PLAIN = regex.compile("[\n !-~\u00c0-\u00ff]*")
#: This tokenizer is slow on new pieces, so a worker remembers many.
MAX_PIECES = 800_000
_AT_ONCE = 2000
_ROWS_AT_ONCE = 1000


def byte_characters() -> dict[int, str]:
    """The characters that byte-level tokenizers write for bytes: printable ones for themselves, then 256 and up."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {b: chr(b) for b in own} | {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in own)}


@lru_cache(maxsize=1)
def text_encoder(description: str) -> TextEncoder:
    """The encoder of a word-level BPE description; a Python worker keeps it from task to task.

    The tokenizer drops white space, merges nothing across it or across the matches of
    its split pattern, and marks the last id of each match.  So plain pieces are
    brought to its byte-level form here, encoded many at a time by its model alone, and
    told apart by that mark.  Other pieces go through the whole tokenizer.
    """
    tokenizer = tokenizers.Tokenizer.from_str(description)
    model = tokenizers.Tokenizer.from_str(json.dumps(json.loads(description) | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}))
    last = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    pieces_and_spaces = regex.compile(SPLIT_PATTERN + "| ").findall
    characters = byte_characters() | {0x20: " "}

    def split(chunks: list[str]) -> tuple[list[str], np.ndarray]:
        chunks = [chunk.strip(" ") for chunk in chunks]
        text = " ".join(chunks)
        # Special tokens and rare characters are left to the tokenizer, with all that touches them.
        if "<|" in text or " " in "".join(chunks) or not PLAIN.fullmatch(text):
            if len(chunks) == 1:
                return chunks, np.array([0, 1])
            half = len(chunks) // 2
            (left, left_ends), (right, right_ends) = split(chunks[:half]), split(chunks[half:])
            return left + right, np.concatenate([left_ends, left_ends[-1] + right_ends[1:]])
        found = pieces_and_spaces(text.lower())
        gaps = np.flatnonzero(np.fromiter((piece == " " for piece in found), bool, len(found)))
        pieces = [piece for piece in found if piece != " "]
        return pieces, np.concatenate([[0], gaps - np.arange(len(gaps)), [len(pieces)]])

    def encode(pieces: list[str]) -> Ids:
        parts = []
        for run in (pieces[i : i + _AT_ONCE] for i in range(0, len(pieces), _AT_ONCE)):
            text = " ".join(run)
            if PLAIN.fullmatch(text) and "<|" not in text and "\n" not in text:
                ids = np.array(model.encode(text.lower().encode().decode("latin-1").translate(characters), add_special_tokens=False).ids, np.int64)
                ends = np.flatnonzero(last[ids]) + 1
            if not PLAIN.fullmatch(text) or "<|" in text or "\n" in text or len(ends) != len(run):
                ids, ends = flat_ids([one.ids for one in tokenizer.encode_batch_fast(run, add_special_tokens=False)])
                ends = ends[1:]
            parts.append((ids.astype(np.int32), ends))
        before = np.cumsum([0] + [len(ids) for ids, _ in parts])
        return np.concatenate([ids for ids, _ in parts]), np.concatenate([[0]] + [ends + n for (_, ends), n in zip(parts, before)])

    return TextEncoder(split, encode, lambda text: text.split(" "), MAX_PIECES)


def word_bpe(tokenizer_dir: str | None = None) -> Callable[[pa.Array], pa.Array]:
    """The function that encodes an Arrow string column with the word-level BPE file, without special tokens.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        description = file.read()

    def encode(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return text_encoder(description)(texts)

    return encode


def write_tokens(docs: DataFrame, path: str, encode: Callable[[pa.Array], pa.Array], end_id: int = END_ID, segment_ids: int = SEGMENT_IDS) -> None:
    """Encode ``docs`` (doc_id, text) and write a token store at ``path``.

    ``encode`` turns an Arrow string column into lists of ids and runs inside the tasks.  Documents are dealt
    to the files by ranges of doc_id, null first; repeated doc_ids stay separate
    documents.  A null or empty text has only the end id.  Other columns are ignored.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, held, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def packed() -> pa.RecordBatch:
            row = {"part": part, "segment": segment, "n_ids": size, "doc_ids": ids, "doc_ends": np.cumsum([len(x) for x in held]).tolist(), "levels": pack(np.concatenate(held))}
            return pa.RecordBatch.from_pylist([row], _SEGMENT_TYPE)

        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                some = batch.slice(at, _ROWS_AT_ONCE)
                lists = encode(some.column("text"))
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
                for key, low, high in zip(some.column("doc_id").to_pylist(), np.concatenate([[0], ends[:-1]]), ends):
                    ids.append(key)
                    held.append(np.append(flat[low:high], end_id))
                    size += len(held[-1])
                    if size >= segment_ids:
                        yield packed()
                        segment, held, ids, size = segment + 1, [], [], 0
        if held:
            yield packed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENTS).write.parquet(path)


def located_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store with ``first``, the number of ids before each."""
    store = spark.read.schema(SEGMENTS).parquet(path)
    sizes = store.select("part", "segment", "n_ids")
    before = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    # One row for each file of the store.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("of_part"))
    places = sizes.withColumn("in_part", before).join(parts, "part").select("part", "segment", (F.col("of_part") + F.col("in_part")).alias("first"))
    return store.join(places, ["part", "segment"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids before it), n_tokens and the crc32 of its ids as little-endian 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = take(row["levels"], np.arange(row["n_ids"])).astype("<u4")
                ends = np.array(row["doc_ends"])
                starts = np.concatenate([[0], ends[:-1]])
                sums = [crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + starts), pa.array(ends - starts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return located_segments(spark, path).mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokens_at(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """Look up single ids: (position, id) for each distinct ``position`` that lies in the store.

    Positions meet their segment over ranges of ``SEGMENT_IDS`` ids, and each segment
    is read once for all positions in it.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = np.array(row["positions"])
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(take(row["levels"], places - row["first"]).astype(np.int64))], ["position", "id"])

    store = located_segments(spark, path)
    last = F.col("first") + F.col("n_ids") - 1
    spans = store.select("part", "segment", "first", last.alias("last"), F.explode(F.sequence(F.floor(F.col("first") / SEGMENT_IDS), F.floor(last / SEGMENT_IDS))).alias("span"))
    wanted = positions.select(F.col("position").cast("bigint")).where("position >= 0").distinct().withColumn("span", F.floor(F.col("position") / SEGMENT_IDS))
    found = wanted.join(spans, "span").where("position between first and last").groupBy("part", "segment").agg(F.collect_list("position").alias("positions"))
    return store.join(found, ["part", "segment"]).select("first", "levels", "positions").mapInArrow(pick, "position bigint, id bigint")
