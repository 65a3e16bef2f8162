"""Benchmark items in a corpus, also with other numbers, names or units.

Texts are turned into templates: each number, name and unit becomes a placeholder of
its type, other words are compared without case and punctuation.  A capitalised word that
begins a sentence may be a name or not, so it is a slot that any such word fills.  Runs of ``WINDOW``
template words are hash-joined with those of the benchmark.  A document contains an
item if the joined runs line up, cover enough of the item, and fill its slots
consistently: the same value in the item is always the same value in the document.
Different values may become the same one.
Words put in or left out move the runs behind them, so runs that are moved by up to the
item's length against each other still count together.
A fixed-size bitmap of the benchmark's runs keeps all others out of the join.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebandit.llm.words import LOWER_ASCII, Block, Words, _hash_spans, blocks, rolling_hash, words_of
from pricebandit.session import cut_lineage

WINDOW = 8
#: A run with fewer ordinary words than this says too little.
LEAST_PLAIN = 5
#: Share of an item's runs that a document must have.
COVERAGE = 0.5
BITMAP_BITS = 26

#: Common units of measurement, time and money.
UNITS = "mm cm m km in inch inches ft feet foot yard yards mile miles mg g kg gram grams kilogram kilograms ton tons oz lb lbs pound pounds ml l liter liters litre litres s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years mph kmh kph percent degrees dollar dollars cent cents euro euros usd eur gbp"
NUMBER, NAME, UNIT = (np.uint64(n) for n in (0x1B873593CC9E2D51, 0x7F4A7C159E3779B9, 0x4CF5AD432745937F))

#: The value of a slot that need not be filled consistently.
ANY = np.uint64(1)


def _hash_strings(values: list[str]) -> np.ndarray:
    sizes = np.array([len(v) for v in values])
    return _hash_spans(np.frombuffer("".join(values).encode(), np.uint8), np.cumsum(sizes) - sizes, sizes)


_UNIT_HASHES = np.sort(_hash_strings(UNITS.split()))
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[[ord(c) for c in ".?!:"]] = True
_IS_DIGIT = np.zeros(256, bool)
_IS_DIGIT[0x30:0x3A] = True
_IS_UPPER = np.zeros(256, bool)
_IS_UPPER[0x41:0x5B] = True


def template(block: Block) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of a block with template hashes, each word's value if it fills a slot, and the words' texts.

    Words of punctuation only are left out.  A number is a word that begins with a
    digit; a name begins with a capital and goes on in lower case.  The value is 0 for
    ordinary words and ``ANY`` for names that begin a sentence.
    """
    words = words_of(block.data, block.offsets)
    starts, ends = words.starts.copy(), words.ends.copy()
    data = np.append(block.data, np.uint8(0x20))
    inner = np.arange(len(starts))
    while len(inner := inner[(starts[inner] < ends[inner]) & _PUNCTUATION[data[starts[inner]]]]):
        starts[inner] += 1
    inner = np.arange(len(starts))
    while len(inner := inner[(starts[inner] < ends[inner]) & _PUNCTUATION[data[ends[inner] - 1]]]):
        ends[inner] -= 1
    full = ends > starts
    text = words.text_of_word()
    begins = np.ones(len(starts), bool)
    begins[1:] = (text[1:] != text[:-1]) | _ENDS_SENTENCE[data[words.ends[:-1] - 1]] | (data[words.ends[:-1]] == 0x0A)
    starts, ends, text, begins = starts[full], ends[full], text[full], begins[full]
    own = _hash_spans(LOWER_ASCII[block.data], starts, ends - starts)
    head, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    number = _IS_DIGIT[head]
    name = _IS_UPPER[head] & (second >= 0x61) & (second <= 0x7A) & ~number
    unit = (_UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, own), len(_UNIT_HASHES) - 1)] == own) & ~number & ~name
    kind = np.where(number, NUMBER, np.where(name, NAME, np.where(unit, UNIT, own)))
    first = np.searchsorted(text, np.arange(len(words.first)))
    value = np.where(name & begins, ANY, own)
    return Words(starts, ends, first, kind), np.where(number | name | unit, value, np.uint64(0)), text


def _runs(block: Block) -> tuple[np.ndarray, ...]:
    """Of each run with enough ordinary words: text, place, number of runs in the text, key, and the values in its slots."""
    words, slots, text = template(block)
    count = max(0, len(text) - WINDOW + 1)
    plain = np.concatenate([[0], np.cumsum(slots == 0)])
    keep = np.flatnonzero((text[:count] == text[WINDOW - 1 :][:count]) & (plain[WINDOW : WINDOW + count] - plain[:count] >= LEAST_PLAIN)) if count else np.zeros(0, np.int64)
    key = rolling_hash(words.hashes, WINDOW)[keep] if count else np.zeros(0, np.uint64)
    runs = np.bincount(text[keep], minlength=block.stop - block.first)
    return text[keep], keep - words.first[text[keep]], runs[text[keep]], key, slots, keep


def _windows(bitmap=None):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                text, at, runs, key, slots, start = _runs(block)
                if bitmap is not None:
                    cell = (key >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
                    found = np.flatnonzero((bitmap.value[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1)
                    text, at, runs, key, start = (x[found] for x in (text, at, runs, key, start))
                if len(text):
                    values = slots[start[:, None] + np.arange(WINDOW)].view(np.int64)
                    ends = np.arange(0, WINDOW * len(text) + 1, WINDOW, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[block.first + text].astype(np.int64)), pa.array(at), pa.array(runs), pa.array(key.view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))], ["id", "at", "runs", "key", "slots"])

    return windows


_WINDOW_ROWS = "id bigint, at bigint, runs bigint, key bigint, slots array<bigint>"


def most_runs(found: list, reach: int) -> int:
    """The greatest number of an item's runs that one place of a document has with consistent slots.

    ``found`` has the joined runs with their place in the item (``at``), how far they are
    moved in the document (``shift``) and the pairs of values in their slots.  From each
    shift the place grows to the next ones, up to ``reach``, while the slots agree.
    """
    moved: dict[int, dict[int, set]] = {}
    for run in found:
        moved.setdefault(run["shift"], {}).setdefault(run["at"], set()).update((p["item"], p["doc"]) for p in run["pairs"])
    shifts = sorted(moved)
    most = 0
    for start in shifts:
        near = shifts[bisect_left(shifts, start - reach) : bisect_right(shifts, start + reach)]
        runs: set[int] = set()
        values: dict[int, int] = {}
        for shift in sorted(near, key=lambda s: abs(s - start)):
            new = moved[shift].keys() - runs
            if any(values.setdefault(item, doc) != doc for at in new for item, doc in moved[shift][at]):
                break
            runs |= new
            most = max(most, len(runs))
    return most


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The benchmark items (item_id, text) that ``docs`` (doc_id, text) contain: one row (doc_id, item_id, share) each.

    Null, empty and very short texts have no runs and match nothing, as do rows
    without an id.  Repeated rows give one result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    items = cut_lineage(benchmark.where("item_id is not null").select(F.col("item_id").alias("id"), "text").mapInArrow(_windows(), _WINDOW_ROWS).distinct(), "benchmark_windows")
    cell = F.shiftrightunsigned("key", 64 - BITMAP_BITS) + 1
    maps = items.select(cell.alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    bits = np.zeros(1 << BITMAP_BITS >> 3, np.uint8)
    for row in maps.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["bucket"] - 1) * len(part) :][: len(part)] = part
    bitmap = spark.sparkContext.broadcast(bits)

    found = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text").mapInArrow(_windows(bitmap), _WINDOW_ROWS)
    d, i = found.alias("d"), items.alias("i")
    pairs = F.filter(F.arrays_zip(F.col("i.slots").alias("item"), F.col("d.slots").alias("doc")), lambda p: (p["item"] != 0) & (p["item"] != int(ANY)) & (p["doc"] != int(ANY)))
    joined = d.join(i, F.col("d.key") == F.col("i.key")).select(F.col("d.id").alias("doc_id"), F.col("i.id").alias("item_id"), (F.col("d.at") - F.col("i.at")).alias("shift"), F.col("i.at").alias("at"), F.col("i.runs").alias("runs"), pairs.alias("pairs"))
    runs = joined.groupBy("doc_id", "item_id").agg(F.first("runs").alias("runs"), F.size(F.collect_set("at")).alias("n"), F.collect_set(F.struct("shift", "at", "pairs")).alias("found"))
    # Few pairs share enough runs anywhere; only those are lined up.
    enough = lambda n: F.col(n) >= coverage * F.col("runs")
    lined_up = runs.where(enough("n")).select("doc_id", "item_id", "runs", F.udf(most_runs, "int", useArrow=False)("found", "runs").alias("most"))
    return lined_up.where(enough("most")).select("doc_id", "item_id", (F.col("most") / F.col("runs")).alias("share"))
