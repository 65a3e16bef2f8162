"""How a chain of filters works together, in every order in which it can be applied.

Each document is reduced to the set of filters it fails, as a bit mask.  Documents are
counted by mask, and all orders are worked out from these few counts.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebandit.llm.text_tries import mark_copies

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
#: The text filters in the order of their bits: too few words, too repetitive, too many
#: capitals, holds a symbol, copy of another document.
FILTERS = "ABCDE"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
_FOLLOWING = bytes(range(0x80, 0xC0))


def _failures(texts: pa.Array) -> pa.Array:
    found = []
    for value in texts.cast(pa.binary()):
        text = value.as_py() or b""
        words = text.split()
        without = lambda unwanted: len(text.translate(None, unwanted))
        found.append(
            (len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * (len(text) - without(_CAPITALS)) > MAX_CAPITALS_PERCENT * without(_FOLLOWING)) << 2
            | (without(_SYMBOLS) < len(text)) << 3
        )
    return pa.array(found, pa.int32())


def failed_filters(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``fails``, the bit mask of the ``FILTERS`` that the text fails.

    A null text counts as empty: it has too few words and may be a copy.  Of equal
    texts all but those with the smallest doc_id are copies.  Other columns stay.
    """
    check = F.arrow_udf(_failures, "int")
    marked = mark_copies(docs.withColumn("fails", check("text")))
    return marked.withColumn("fails", F.col("fails") + F.when(F.col("is_copy"), 1 << FILTERS.index("E")).otherwise(0)).drop("is_copy")


def audit_orders(docs: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``docs`` has a row per document: part, fails (bit i: fails ``filters[i]``), good and
    toxic (null counts as false).  Returns part, filter_order, step and the counts

    * kept and removed: documents left after the step, and taken out by it;
    * redundant: documents that fail the filter but were taken out before;
    * unique_fails: documents that fail this filter alone;
    * good_lost and toxic_lost: good and toxic ones among the removed;
    * shapley: the filter's removals added up over all orders.

    A null part counts as the empty string.  Without documents there are no rows.
    """
    masks = docs.groupBy(F.coalesce("part", F.lit("")).alias("part"), F.col("fails").cast("int").alias("fails")).agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # At most one entry per mask.
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("masks"))
    cases = parts.select("*", F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))).alias("before"))
    cases = cases.select("*", F.explode(F.array(*[F.lit(1 << i) for i in range(len(filters))])).alias("bit")).where(F.col("before").bitwiseAND(F.col("bit")) == 0)

    fails = lambda m, bits: m["fails"].bitwiseAND(F.col(bits)) != 0
    total = lambda where, value=lambda m: m["n"]: F.aggregate(F.filter("masks", where), F.lit(0).cast("bigint"), lambda a, m: a + value(m))
    removed = lambda m: fails(m, "bit") & ~fails(m, "before")
    share = lambda m: (m["n"] * F.lit(factorial(len(filters))) / F.bit_count(m["fails"])).cast("bigint")
    counted = cases.select(
        "part", "before", "bit",
        total(lambda m: ~fails(m, "before") & ~fails(m, "bit")).alias("kept"),
        total(removed).alias("removed"),
        total(lambda m: fails(m, "bit") & fails(m, "before")).alias("redundant"),
        total(lambda m: m["fails"] == F.col("bit")).alias("unique_fails"),
        total(removed, lambda m: m["good"]).alias("good_lost"),
        total(removed, lambda m: m["toxic"]).alias("toxic_lost"),
        total(lambda m: fails(m, "bit"), share).alias("shapley"),
    )
    bit_of = {name: 1 << i for i, name in enumerate(filters)}
    steps = [("".join(order), i + 1, sum(bit_of[f] for f in order[:i]), bit_of[order[i]]) for order in permutations(filters) for i in range(len(order))]
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, bit int")
    return counted.join(steps, ["before", "bit"]).select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
