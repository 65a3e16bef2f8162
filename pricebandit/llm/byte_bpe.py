"""Byte-level BPE through a sentencepiece model that is written straight from the ranks.

A rank file lists byte strings and their merge ranks.  Each byte gets one printable
character of its own, so that every byte string is a sentencepiece piece; a piece's
score is its negative rank, which makes sentencepiece merge in rank order; and the
normaliser changes nothing.  Texts are first cut by the vocabulary's split pattern,
and no merge crosses a cut.  Decoding looks up the bytes of each id.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from pricebandit.llm.pieces import TextEncoder, flat_ids, gather, split_each

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Byte b is written as character b + 256: printable letters, none of which sentencepiece treats specially.
BYTE_TO_CHAR = {b: chr(256 + b) for b in range(256)}
#: Decoding takes about 30 times the bytes of so many ids at once.
_IDS_AT_ONCE = 1 << 18


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file in rank order."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_TO_CHAR)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks; one unused id follows for unknown pieces."""
    model = proto.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_characters(token), score=-rank, type=proto.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type = proto.TrainerSpec.BPE
    trainer.vocab_size = len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(tokens), -1, -1, -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = normalizer.escape_whitespaces = False
    return model.SerializeToString()


@lru_cache(maxsize=1)
def text_encoder(model: bytes) -> TextEncoder:
    """The encoder of a serialised model; a Python worker keeps it from task to task."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    encode = lambda pieces: flat_ids(processor.encode([as_characters(p.encode()) for p in pieces], num_threads=1))
    return TextEncoder(partial(split_each, regex.compile(SPLIT_PATTERN).findall), encode, regex.compile(r"\s*\S+|\s+").findall)


class ByteBpe:
    """Column functions that encode texts to ids and decode ids to bytes."""

    def __init__(self, spark: SparkSession, tokenizer_dir: str | None = None):
        """``tokenizer_dir`` holds the rank file and defaults to the environment variable TOKENIZER_DIR."""
        tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
        model = spark.sparkContext.broadcast(sentencepiece_model(tokens))
        table = np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        table = spark.sparkContext.broadcast(table)

        def decoded(ids: pa.Array) -> pa.Array:
            data, ends = table.value
            flat = ids.flatten().to_numpy(zero_copy_only=False)
            parts = [gather(data, ends, flat[at : at + _IDS_AT_ONCE])[0] for at in range(0, len(flat), _IDS_AT_ONCE)]
            stop = np.concatenate([[0], np.cumsum(np.diff(ends)[flat])])
            rows = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(stop[rows].astype(np.int32)), pa.py_buffer(b"".join(parts))])

        @F.arrow_udf("array<int>")
        def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(text_encoder(model.value), columns)

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            return decoded(ids)

        @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
        def round_trip(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(text_encoder(model.value), columns):
                yield pa.StructArray.from_arrays([ids, decoded(ids)], ["ids", "decoded"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column | str) -> Column:
        """Ids of each text, without special tokens; null and empty texts give an empty list."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes behind each list of ids; a null list gives no bytes, an id outside the vocabulary is an error."""
        return self._decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """``ids`` of each text and the bytes ``decoded`` from them, by one Python worker instead of two."""
        return self._round_trip(text)
