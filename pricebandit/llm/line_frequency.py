"""Quality rules, and removal of lines that many documents of a host repeat.

Menus, notices and footers repeat from page to page of a host.  Lines are normalised
and hashed, the distinct documents of each host that have a line are counted, and
lines that enough of them have are removed, however large the host is.  A document that
loses most of its words that way has no text of its own and is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebandit.session import cut_lineage

SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: A line is frequent if at least this many distinct documents of its host have it.
LEAST_DOCUMENTS = 5
#: A document is depleted if less than this share of its words is left.
WORDS_LEFT = 0.5
WINDOW = 8


def words(text: Column) -> Column:
    return F.filter(F.split(text, SEPARATORS), lambda w: w != "")


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def line_key(line: Column) -> Column:
    """Equal for lines that differ only in case, white space or digits."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), SEPARATORS, " "), "[0-9]+", "0")))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def repeated_words(text_words: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words that occurs twice or more among ``text_words``."""

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(keys: Column) -> Column:
        placed = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        again = _let(placed, lambda p: F.filter(p, lambda x, i: (i > 0) & (F.get(p, i - 1)["key"] == x["key"]) | F.coalesce(F.get(p, i + 1)["key"] == x["key"], F.lit(False))))
        first = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        add = lambda s, at: F.struct((at + WINDOW).alias("end"), (s["n"] + at + WINDOW - F.greatest(s["end"], at)).alias("n"))
        return F.aggregate(F.array_sort(F.transform(again, lambda x: x["at"])), first, add)["n"]

    # The sort is only needed where some window repeats.
    count = lambda keys: F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(keys)).otherwise(0)
    return F.when(F.size(text_words) >= WINDOW, _let(_let(F.transform(text_words, lambda w: F.xxhash64(w)), windows), count)).otherwise(0)


def base_features(docs: DataFrame) -> DataFrame:
    """Add the counts that the base rules need to ``docs`` (doc_id, host, text)."""
    lines = F.filter(F.split("text", "\n"), _has_word)
    counts = lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), F.char_length(F.array_join(w, "")).cast("bigint").alias("word_chars"), repeated_words(w).cast("bigint").alias("n_repeat_words"))
    return docs.select(
        "doc_id",
        "host",
        "text",
        _let(words(F.col("text")), counts).alias("_words"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
    ).select("*", "_words.*").drop("_words")


def frequent_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """The frequent lines of each document that has any: (row, frequent, n_words_removed), with the keys of the lines.

    ``docs`` has host, text and row, which is equal for equal documents only.  Documents
    with the same text count as one, so copies don't make their own lines frequent.
    """
    lines = F.transform(F.filter(F.split("text", "\n"), _has_word), lambda line: F.struct(line_key(line).alias("key"), F.size(words(line)).alias("n_words")))
    keyed = cut_lineage(docs.select("row", F.xxhash64("host").alias("host"), F.xxhash64("text").alias("content"), lines.alias("lines")), "line_keys")
    contents = keyed.groupBy("host", "content").agg(F.first("lines.key").alias("keys"))
    counts = contents.select("host", F.explode(F.array_distinct("keys")).alias("key")).groupBy("host", "key").agg(F.count("*").alias("n"))
    frequent = cut_lineage(counts.where(F.col("n") >= least).select("host", "key"), "frequent_lines")
    found = keyed.select("row", "host", F.posexplode("lines").alias("at", "line")).select("row", "host", "at", "line.*").join(frequent, ["host", "key"], "left_semi")
    # As a set, since repeated rows list their lines several times.
    removed = cut_lineage(found.groupBy("row").agg(F.collect_set(F.struct("at", "n_words", "key")).alias("removed")), "lines_to_remove")
    n_words = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, line: total + line["n_words"])
    return removed.select("row", F.array_distinct("removed.key").alias("frequent"), n_words.alias("n_words_removed"))


def apply_quality_rules(docs: DataFrame, least: int = LEAST_DOCUMENTS, words_left: float = WORDS_LEFT) -> DataFrame:
    """Judge ``docs`` (doc_id, host, text) and remove their frequent lines.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, n_words_left and text without the removed lines.  A null text
    counts as empty and fails the base rules.  A null host is a host of its own.
    Repeated rows are judged each for itself; other columns are ignored.
    """
    docs = docs.select("doc_id", "host", F.coalesce("text", F.lit("")).alias("text"))
    row = F.xxhash64("doc_id", F.lit("host"), "host", "text").alias("row")
    frequent = frequent_lines(docs.select("host", "text", row), least)
    judged = base_features(docs).withColumn("row", row).join(frequent, "row", "left")
    left = F.when(F.col("frequent").isNull(), F.col("text")).otherwise(F.array_join(F.filter(F.split("text", "\n"), lambda line: ~(_has_word(line) & F.array_contains("frequent", line_key(line)))), "\n"))
    # Not counted in the text that is left, so a caller that drops the text never shuffles it.
    judged = judged.withColumn("left", left).withColumn("n_words_left", F.col("n_words") - F.coalesce("n_words_removed", F.lit(0)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    kept = ~failed & (F.col("n_words_left") >= words_left * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), kept.alias("kept"), "n_words_left", F.col("left").alias("text"))
