"""The language of each part of a text, and of the text as a whole.

Every word gets a score for each known language from the character n-grams of that
language's texts.  The script of a word narrows the candidates: a language that is
not written in it is out.  A Viterbi path over the words then labels the text, where
every change of language costs ``SWITCH_COST``, so single foreign words don't split a
span but a quoted passage does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebandit.llm.words import IS_SEPARATOR, LOWER_ASCII, Block, Words, blocks, words_of

UNDETERMINED = "und"
SWITCH_COST = 12.0
#: A language counts as written in a script if this share of its words is.
SCRIPT_SHARE = 0.02
BUCKET_BITS = 16
NGRAM_BYTES = 3
_BLOCK_BYTES = 1 << 20
_PLAIN = np.where(IS_SEPARATOR, np.uint8(0x20), LOWER_ASCII)

#: First code point of each range, and the script of its letters; 0 stands for ranges of no script in particular.
SCRIPT_RANGES = [
    (0x0000, 0), (0x0041, 1), (0x005B, 0), (0x0061, 1), (0x007B, 0), (0x00AA, 1), (0x00AB, 0), (0x00B5, 1), (0x00B6, 0),
    (0x00BA, 1), (0x00BB, 0), (0x00C0, 1), (0x00D7, 0), (0x00D8, 1), (0x00F7, 0), (0x00F8, 1), (0x02B0, 0),
    (0x0370, 2), (0x0400, 3), (0x0530, 4), (0x0590, 5), (0x0600, 6), (0x0700, 7), (0x0900, 8), (0x0980, 9),
    (0x0A00, 10), (0x0E00, 11), (0x0E80, 12), (0x10A0, 13), (0x1100, 14), (0x1200, 15), (0x1D00, 1), (0x1F00, 2), (0x2000, 0),
    (0x2C00, 15), (0x2E00, 0), (0x3040, 16), (0x3100, 15), (0x3130, 14), (0x3190, 0), (0x3400, 17), (0x4DC0, 0), (0x4E00, 17), (0xA000, 15),
    (0xAC00, 14), (0xD7B0, 0), (0xF900, 17), (0xFB00, 1), (0xFB07, 15), (0xFE00, 0), (0xFF21, 1), (0xFF5B, 0), (0x10000, 15), (0x1F000, 0), (0x20000, 17), (0x32000, 0),
]
N_SCRIPTS = 18
#: The script of all letters that the ranges don't place.
OTHER_SCRIPT = 15
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_RANGE_SCRIPTS = np.array([script for _, script in SCRIPT_RANGES], np.uint8)


class LanguageModel(NamedTuple):
    languages: list[str]
    #: Log probability of each n-gram bucket in each language.
    ngrams: np.ndarray
    #: Whether each language is written in each script.
    writes: np.ndarray
    #: The language with most training words, for texts that give no evidence.
    usual: int


@lru_cache(1)
def _scripts() -> np.ndarray:
    """The script of every code point that is a letter by its Unicode category, 0 for all others."""
    letter = np.fromiter((category(chr(point))[0] == "L" for point in range(0x110000)), bool, 0x110000)
    script = np.repeat(_RANGE_SCRIPTS, np.diff(np.append(_RANGE_STARTS, 0x110000)))
    return np.where(letter, np.where(script > 0, script, np.uint8(OTHER_SCRIPT)), np.uint8(0))


def _first_letter_script(data: np.ndarray, words: Words) -> np.ndarray:
    """The script of each word: the highest-numbered one among its letters, 0 if it has none."""
    start = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int32)
    lead, b, c, d = (padded[start + i] for i in range(4))
    point = np.where(lead < 0x80, lead, 0)
    for low, high, value in ((0xC0, 0xE0, (lead & 0x1F) << 6 | b & 0x3F), (0xE0, 0xF0, (lead & 0x0F) << 12 | (b & 0x3F) << 6 | c & 0x3F), (0xF0, 0x100, (lead & 7) << 18 | (b & 0x3F) << 12 | (c & 0x3F) << 6 | d & 0x3F)):
        point = np.where((lead >= low) & (lead < high), value, point)
    script = np.zeros(len(data) + 1, np.uint8)
    script[start] = _scripts()[point]
    spans = np.column_stack([words.starts, words.ends]).ravel()
    return np.maximum.reduceat(script, spans)[::2] if len(spans) else np.zeros(0, np.uint8)


def _word_ngrams(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """N-gram buckets of all words with the space around them, and where each word's begin."""
    text = np.concatenate([[0x20], _PLAIN[data], np.full(9, 0x20, np.uint8)]).astype(np.uint8)
    eight = np.ndarray((len(data) + 1,), "<u8", text, strides=(1,)) & np.uint64((1 << 8 * NGRAM_BYTES) - 1)
    bucket = (eight * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    return bucket, np.column_stack([words.starts, words.ends]).ravel()


def train_languages(examples: DataFrame) -> LanguageModel:
    """Learn every language of ``examples`` (text, lang); rows without a text or a language are left out."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for block in blocks(batch.column("text"), _BLOCK_BYTES):
                words = words_of(block.data, block.offsets)
                script, (bucket, _) = _first_letter_script(block.data, words), _word_ngrams(block.data, words)
                of_row = langs[block.first : block.stop]
                letters = np.zeros(len(block.data) + 1, bool)
                edge = np.zeros(len(block.data) + 1, np.int8)
                edge[words.starts[script > 0]] += 1
                edge[words.ends[script > 0]] -= 1
                letters = np.cumsum(edge, dtype=np.int8) > 0
                for lang in set(of_row):
                    ngrams, scripts = counts.setdefault(lang, (np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(N_SCRIPTS, np.int64)))
                    for i in np.flatnonzero(of_row == lang):
                        a, b = block.offsets[i], block.offsets[i + 1]
                        ngrams += np.bincount(bucket[a:b][letters[a:b]], minlength=len(ngrams))
                        scripts += np.bincount(script[words.first[i] : words.first[i + 1]], minlength=N_SCRIPTS)
        for lang, (ngrams, scripts) in counts.items():
            found, used = np.flatnonzero(ngrams), np.flatnonzero(scripts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * (len(found) + len(used))), pa.array(np.concatenate([found, -1 - used])), pa.array(np.concatenate([ngrams[found], scripts[used]]))], ["lang", "bucket", "n"])

    rows = examples.where("lang is not null and text is not null").select("text", "lang").mapInArrow(counted, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    lang, bucket, n = np.array(rows.column("lang").to_pylist(), object), rows.column("bucket").to_numpy(), rows.column("n").to_numpy()
    languages = sorted(set(lang))
    ngrams, scripts = np.zeros((1 << BUCKET_BITS, len(languages))), np.zeros((N_SCRIPTS, len(languages)))
    for i, name in enumerate(languages):
        mine = lang == name
        ngrams[bucket[mine & (bucket >= 0)], i] = n[mine & (bucket >= 0)]
        scripts[-1 - bucket[mine & (bucket < 0)], i] = n[mine & (bucket < 0)]
    scripts[0] = 0
    logs = np.log((ngrams + 0.5) / (ngrams.sum(0) + 0.5 * len(ngrams))).astype(np.float32)
    return LanguageModel(languages, logs, scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(0)), int(scripts.sum(0).argmax()) if languages else 0)


def word_scores(block: Block, words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Each word's score by language, 0 for the best; and its script."""
    script, (bucket, spans) = _first_letter_script(block.data, words), _word_ngrams(block.data, words)
    scores = np.zeros((len(words.starts), len(model.languages)), np.float32)
    if len(spans):
        for i in range(len(model.languages)):
            scores[:, i] = np.add.reduceat(model.ngrams[:, i][bucket], spans)[::2]
    allowed = model.writes[script]
    allowed |= ~allowed.any(1, keepdims=True)
    scores = np.where(allowed, scores, np.float32(-1e9))
    scores -= scores.max(1, keepdims=True, initial=-np.inf)
    # A word says nothing about the language if it has no letter, or none of a known script.
    scores[~model.writes.any(1)[script]] = 0
    return np.maximum(scores, np.float32(-1000)), script


def best_paths(scores: np.ndarray, first: np.ndarray, switch_cost: float = SWITCH_COST) -> np.ndarray:
    """The language number of every word on the best path of its text, all texts of a block side by side."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, size = first[:-1][order], size[order]
    active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
    came, label = np.zeros(scores.shape, np.uint8 if scores.shape[1] < 256 else np.int32), np.zeros(len(scores), np.int64)
    own = np.arange(scores.shape[1])
    total = np.zeros((len(size), scores.shape[1]), np.float32)
    for step, n in enumerate(active):
        at, now = start[:n] + step, total[:n]
        if step:
            best = now.argmax(1)
            switch = now[np.arange(n), best] - np.float32(switch_cost)
            stay = now >= switch[:, None]
            came[at] = np.where(stay, own, best[:, None])
            now = np.maximum(now, switch[:, None])
        total[:n] = now + scores[at]
    current = total.argmax(1) if len(size) else np.zeros(0, np.int64)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = start[:n] + step
        label[at] = current[:n]
        if step:
            current[:n] = came[at, current[:n]]
    return label


def identify_language(docs: DataFrame, model: LanguageModel):
    """A column function from text to (lang, score, spans).

    ``lang`` is the language of most words that have letters, ties to the first in
    alphabetical order, and ``score`` its share of them.  ``spans`` lists each run of
    one language with its first word and number of words.  A null text or one without
    letters is ``und`` with score 0 and no spans; letters of scripts that no known
    language uses are taken for the most usual language, with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])))])

    @F.arrow_udf("struct<lang: string, score: double, spans: array<struct<lang: string, first_word: bigint, n_words: bigint>>>")
    def identify(texts: pa.Array) -> pa.Array:
        model = shared.value
        names, out = pa.array([*model.languages, UNDETERMINED]), []
        for block in blocks(texts, _BLOCK_BYTES):
            words = words_of(block.data, block.offsets)
            rows, known = len(words.first) - 1, len(model.languages)
            text = words.text_of_word()
            if known:
                scores, script = word_scores(block, words, model)
                label = best_paths(scores, words.first)
            else:
                script, label = np.zeros(len(text), np.uint8), np.zeros(len(text), np.int64)
            lettered, telling = script > 0, model.writes.any(1)[script] if known else script > 0
            votes = np.bincount(text[telling] * max(known, 1) + label[telling], minlength=rows * max(known, 1)).reshape(rows, -1)
            total = np.bincount(text[lettered], minlength=rows)
            lang = np.where(total == 0, known, np.where(votes.any(1), votes.argmax(1), model.usual))
            score = np.where(total == 0, 0.0, votes.max(1) / np.maximum(total, 1))
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (label[1:] != label[:-1])
            new &= total[text] > 0
            begin = np.flatnonzero(new)
            length = np.diff(np.append(begin, len(text)))
            length = np.minimum(length, words.first[text[begin] + 1] - begin)
            spans = pa.StructArray.from_arrays([names.take(pa.array(label[begin])), pa.array(begin - words.first[text[begin]]), pa.array(length)], ["lang", "first_word", "n_words"])
            ends = np.concatenate([[0], np.cumsum(np.bincount(text[begin], minlength=rows))]).astype(np.int32)
            out.append(pa.StructArray.from_arrays([names.take(pa.array(lang)), pa.array(score), pa.ListArray.from_arrays(pa.array(ends), spans)], ["lang", "score", "spans"]))
        return pa.concat_arrays([part.cast(kind) for part in out]) if out else pa.array([], kind)

    return identify
