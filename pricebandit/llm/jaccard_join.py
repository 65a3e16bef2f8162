"""Links between documents that share most of their word n-grams.

Two documents link when the Jaccard similarity of their sets of ``shingle_words``
consecutive words reaches ``percent``.  The join is exact: prefixes only choose
which pairs are compared.

* All shingles stand in one global order, the widely shared ones last.  Two sets
  that are similar enough share a shingle within their prefixes, the first
  ``n - ceil(percent * n) + 1`` shingles of each in that order.
* Documents with the same size and the same prefix form one group, and only the
  group enters the inverted index.
* Among the groups that share a prefix shingle, each is first compared with one of
  them, the hub.  In a large family of near copies this already connects everybody
  with as many comparisons as there are members.
* Only groups that are still in different components are then compared pair by
  pair, if size and position of the shared shingle allow a link.
* Candidate group pairs are expanded to their members.  Each member has a bitmap with
  the parity of its shingles per bit; two bitmaps never differ in more bits than the
  sets in shingles, so pairs that differ in too many are out.  The others are verified
  on whole sets.

Links within one component that are not needed to connect it are not listed, so a
group of copies never yields all of its pairs; no component is ever lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebandit.llm.components import connected_components
from pricebandit.llm.words import LOWER_ASCII, Block, blocks, rolling_hash, scramble, words_of
from pricebandit.session import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 75
#: At most so many widely shared shingles get a place of their own in the global order.
MAX_COMMON = 1 << 20
NEEDED_BITS = 26
#: 64-bit words of a set's parity bitmap.
PARITY_WORDS = 16
_FLUSH = 1_000_000
_BLOCK_BYTES = 1 << 20


def shingle_sets(block: Block, shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a block, as (text, shingle) in ascending order.

    Words are compared with A-Z in lower case.  A text with fewer words than a
    shingle has its whole word sequence as its only shingle.
    """
    words = words_of(LOWER_ASCII[block.data], block.offsets)
    text, sizes = words.text_of_word(), np.diff(words.first)
    full = rolling_hash(words.hashes, shingle_words)
    at = np.flatnonzero(text[: len(full)] == text[shingle_words - 1 :]) if len(full) else np.zeros(0, np.int64)
    texts, shingles = [text[at]], [full[at]]
    for n in range(1, shingle_words):
        short = np.flatnonzero(sizes == n)
        if len(short):
            texts.append(short)
            shingles.append(rolling_hash(words.hashes, n)[words.first[short]])
    text, shingle = np.concatenate(texts), np.concatenate(shingles)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return text[new], shingle[new]


def common_shingles(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The most widely shared shingles and their ranks, at most ``MAX_COMMON`` of them.

    Each task reports the shingles that several of its documents have, and the
    reports are added up.  This only sets the order in which prefixes are taken;
    any order gives the same links.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flushed() -> pa.RecordBatch:
            shingle, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(shingle[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

        for batch in batches:
            for block in blocks(batch.column("text"), _BLOCK_BYTES):
                held.append(shingle_sets(block, shingle_words)[1])
                if sum(map(len, held)) > _FLUSH:
                    yield flushed()
        if held:
            yield flushed()

    counts = docs.select("text").mapInArrow(repeated, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts.select("shingle", F.floor(F.log2("n")).cast("int").alias("rank")), "common_shingles")
    sizes, least, total = {r["rank"]: r["n"] for r in counts.groupBy("rank").agg(F.count("*").alias("n")).collect()}, 1, 0
    for rank in sorted(sizes, reverse=True):
        total += sizes[rank]
        if total > MAX_COMMON:
            least = rank + 1
            break
    found = counts.where(F.col("rank") >= least).toArrow()
    shingle = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], found.column("rank").to_numpy()[order]


def _prefix_length(n, percent: int):
    """How many first shingles of ``n`` a linked set must share at least one of."""
    return n - (percent * n + 99) // 100 + 1


def parities(text: np.ndarray, shingle: np.ndarray, rows: int) -> np.ndarray:
    """For each text ``PARITY_WORDS`` words whose bits tell whether an odd number of its shingles falls on them."""
    bit = scramble(shingle ^ np.uint64(0x69C3A5F01E2D4B87))
    words = np.zeros(rows * PARITY_WORDS, np.uint64)
    np.bitwise_xor.at(words, text * PARITY_WORDS + (bit >> np.uint64(32)).astype(np.int64) % PARITY_WORDS, np.uint64(1) << (bit & np.uint64(63)))
    return words.view(np.int64)


def plausible_pairs(pairs: DataFrame, signed: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Drop the pairs (a, b) whose bitmaps prove that their sets differ too much; no linked pair is lost."""
    side = lambda c: signed.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("parity").alias(f"parity_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    apart = sum(F.bit_count(F.get("parity_a", F.lit(i)).bitwiseXOR(F.get("parity_b", F.lit(i)))) for i in range(PARITY_WORDS))
    total = F.col("n_a") + F.col("n_b")
    return both.where((100 + percent) * (total - apart) >= 2 * percent * total).select("a", "b").distinct()


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: set size, a 128-bit key and a parity bitmap of the whole set, and the prefix with its own key."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, shingle_words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = common.value
        for batch in batches:
            for block in blocks(batch.column("text"), _BLOCK_BYTES):
                rows = block.stop - block.first
                text, shingle = shingle_sets(block, shingle_words)
                size = np.bincount(text, minlength=rows)
                first = np.concatenate([[0], np.cumsum(size)])
                sums = lambda x, ends: np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])[ends]).view(np.int64)
                set_a, set_b = sums(scramble(shingle), first), sums(scramble(shingle ^ np.uint64(0xA5A5A5A5A5A5A5A5)), first)
                parity = parities(text, shingle, rows)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingle), len(known) - 1)
                    rank = np.where(known[at] == shingle, ranks[at], 0)
                    shingle = shingle[np.argsort(text * 64 + rank, kind="stable")]
                length = np.where(size > 0, _prefix_length(size, percent), 0)
                place = np.arange(len(shingle)) - np.repeat(first[:-1], size)
                prefix = shingle[place < np.repeat(length, size)]
                ends = np.concatenate([[0], np.cumsum(length)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, rows),
                        pa.array(size),
                        pa.array(set_a),
                        pa.array(set_b),
                        pa.array(sums(scramble(prefix ^ np.uint64(0x3C3C3C3C3C3C3C3C)), ends)),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(prefix.view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(np.arange(0, len(parity) + 1, PARITY_WORDS, dtype=np.int32)), pa.array(parity)),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "prefix_key", "prefix", "parity"],
                )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, prefix_key bigint, prefix array<bigint>, parity array<bigint>")


def _marked(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the cells of the column ``cell``."""
    maps = ids.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    bits = np.zeros(1 << NEEDED_BITS >> 3, np.uint8)
    for row in maps.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        bits[(row["bucket"] - 1) * len(part) :][: len(part)] = part
    return bits


def shared_shingles(docs: DataFrame, pairs: DataFrame, shingle_words: int = SHINGLE_WORDS, short: bool = False) -> DataFrame:
    """The set sizes ``n_a`` and ``n_b`` of the pairs (a, b) of doc_ids, and how many shingles they share.

    Two bitmaps tell the tasks which documents are needed on which side, so no text is
    shuffled, and each set only for its side.  A document that only shares another's bit
    joins with no pair.  With ``short`` hashes of half the length the sets take half the
    space, and ``shared`` may be a little off.
    """
    cell = lambda c: (F.pmod(F.xxhash64(c), F.lit(1 << NEEDED_BITS)) + 1).alias("cell")
    sides = docs.sparkSession.sparkContext.broadcast([_marked(pairs.select(cell(c))) for c in ("a", "b")])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("cell").to_numpy() - 1
            of_a, of_b = ((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1 for bits in sides.value)
            needed = of_a | of_b
            batch, of_a, of_b = batch.filter(pa.array(needed)), of_a[needed], of_b[needed]
            for block in blocks(batch.column("text"), _BLOCK_BYTES):
                rows = block.stop - block.first
                text, shingle = shingle_sets(block, shingle_words)
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=rows))]).astype(np.int32)
                values = (shingle >> np.uint64(32)).astype(np.uint32).view(np.int32) if short else shingle.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, rows), pa.array(of_a[block.first : block.stop]), pa.array(of_b[block.first : block.stop]), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                    ["doc_id", "of_a", "of_b", "shingles"],
                )

    columns = f"doc_id bigint, of_a boolean, of_b boolean, shingles array<{'int' if short else 'bigint'}>"
    sets = cut_lineage(docs.where("doc_id is not null").select("doc_id", "text", cell("doc_id")).mapInArrow(expand, columns), "shingle_sets")
    side = lambda c: sets.where(f"of_{c}").select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    return both.select("a", "b", F.size("set_a").cast("bigint").alias("n_a"), F.size("set_b").cast("bigint").alias("n_b"), F.size(F.array_intersect("set_a", "set_b")).alias("shared"))


def verified_links(docs: DataFrame, pairs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Keep the pairs (a, b) of doc_ids whose whole shingle sets are similar enough.

    Short hashes decide all pairs but those so close to the limit that equal hashes of
    different shingles could matter; these are compared again by their full hashes.
    """
    enough = lambda shared: (100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b"))
    # Some 2^-32 of all pairs of shingles have equal short hashes; many times that is allowed for.
    error = 6 + F.floor(F.col("n_a") * F.col("n_b") / F.lit(float(1 << 28)))
    compared = shared_shingles(docs, pairs, shingle_words, short=True).where(enough(F.col("shared") + error))
    compared = cut_lineage(compared.select("a", "b", enough(F.col("shared") - error).alias("sure")), "compared")
    close = shared_shingles(docs, compared.where("not sure").select("a", "b"), shingle_words).where(enough(F.col("shared")))
    return compared.where("sure").select("a", "b").union(close.select("a", "b"))


def jaccard_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group ``docs`` (doc_id, text) by links of at least ``percent`` Jaccard similarity.

    Returns one row per row: doc_id, n_shingles and component_id, the smallest
    doc_id that can be reached over links, itself included.  Null, empty and
    blank texts have no shingles and link with nothing, not even with each other.
    Rows without a doc_id take no part and have a null component.  doc_id is
    expected to be unique; of rows that share one, each is judged by its own text.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = cut_lineage(signatures(docs, shingle_words, percent), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    # A class is one distinct set, named by its smallest doc_id.
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set, "prefix_key").agg(F.min("doc_id").alias("id"))
    groups = signed.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "prefix_key").agg(F.min("doc_id").alias("group"), F.first("prefix").alias("prefix"))
    members = cut_lineage(classes.join(groups.select("n_shingles", "prefix_key", "group"), ["n_shingles", "prefix_key"]).select("id", "group", *same_set), "members")

    # The inverted index: the shingles that stand in the prefixes of several groups.
    listed = groups.select("group", F.col("n_shingles").cast("int").alias("n"), F.posexplode("prefix").alias("at", "shingle"))
    of_shingle = Window.partitionBy("shingle")
    index = listed.withColumn("hub", F.min(F.struct("group", "n")).over(of_shingle)).withColumn("last", F.max("group").over(of_shingle)).where("hub.group != last")
    index = cut_lineage(index.select("shingle", "group", "n", "at", F.col("hub.group").alias("hub"), F.col("hub.n").alias("hub_n")), "index")

    sizes_allow = lambda n, m: 100 * F.least(n, m) >= percent * F.greatest(n, m)
    to_hub = index.where((F.col("group") != F.col("hub")) & sizes_allow(F.col("n"), F.col("hub_n"))).select("hub", "group").distinct()
    near = to_hub.join(members.select("group", "id"), "group").select(F.col("hub").alias("a"), F.col("id").alias("b"))
    within = members.where("id != group").select(F.col("group").alias("a"), F.col("id").alias("b"))
    tried = cut_lineage(plausible_pairs(near.union(within), signed, percent), "pairs")
    links = cut_lineage(verified_links(docs, tried, shingle_words, percent), "links")

    # What is not connected yet is compared pair by pair.
    labels = connected_components(links)
    placed = cut_lineage(members.select("id", "group").join(labels.withColumnRenamed("node", "id"), "id", "left").select("id", "group", F.coalesce("component", "id").alias("component")), "placed")
    spans = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_index = index.select("shingle", "group", "n", "at").join(spans, "group").withColumn("least", F.min("low").over(of_shingle)).withColumn("most", F.max("high").over(of_shingle)).where("least != most").drop("least", "most")
    open_index = cut_lineage(open_index, "open_index")
    x, y = open_index.alias("x"), open_index.alias("y")
    # A linked pair's first shared shingle leaves room for all that it must share.
    room = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    apart = ~((F.col("x.low") == F.col("y.high")) & (F.col("x.high") == F.col("y.low")))
    pair = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") < F.col("y.group")) & apart
    pair &= sizes_allow(F.col("x.n"), F.col("y.n")) & (room * (100 + percent) >= percent * (F.col("x.n") + F.col("y.n")))
    rest = x.join(y, pair).select(F.col("x.group").alias("g"), F.col("y.group").alias("h")).distinct().union(spans.where("low != high").select("group", "group"))
    of_g = placed.select(F.col("group").alias("g"), F.col("id").alias("a"), F.col("component").alias("ca"))
    of_h = placed.select(F.col("group").alias("h"), F.col("id").alias("b"), F.col("component").alias("cb"))
    rest = rest.join(of_g, "g").join(of_h, "h").where("ca != cb").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    rest = rest.join(tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    rest = cut_lineage(plausible_pairs(rest, signed, percent), "pairs")
    more = verified_links(docs, rest, shingle_words, percent)

    labels = connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    of_set = members.join(labels.withColumnRenamed("node", "id"), "id", "left").select(*same_set, F.coalesce("component", "id").alias("component"))
    out = signed.select("doc_id", *same_set).join(of_set, same_set, "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
