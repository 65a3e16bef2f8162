"""Removal of lines that are instances of a template many documents share.

Lines such as "Page 3 of 12" or "Posted by Ann on Monday" differ only in some fields.
As in a log parser's fixed-depth tree, a line first goes to the leaf of its number of
tokens and its leading tokens, with tokens that hold digits already wild.  A leading
token also becomes wild if few lines have it compared with those that have the same
words around it, so "Posted by Ann on" and "Posted by Tom on" lead to one leaf.  Within a
leaf, the most common tokens of a line are its frame, and a token that few lines have
compared with the frame is a variable field.  Only such shares decide, so a template is
the same in a small corpus and in a large one.  The tokens that remain, with the fields
wild, are the line's template.  A template that enough documents have is dropped from all
of them but the first.  Lines whose own template is too rare are judged by their frame.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebandit.session import cut_lineage

SEPARATORS = r"[\x20\x09-\x0D]+"
WILD = "<*>"
LEADING_TOKENS = 3
LEAST_DOCUMENTS = 10
#: A line follows a template only if at least this share of its tokens without digits is fixed, and one token at least.
FIXED_SHARE = 0.6
#: A token is a field if it is in less than this share of the lines that have the words around it, or the frame's tokens.
FIELD_SHARE = 0.1
#: Into so many parts the instances of each template are dealt when they are looked up.
SPREAD = 32


def lines_as_tokens(text: Column) -> Column:
    """The tokens of each line of a text, those with digits wild."""
    # Possessive runs that begin at a token's start read every character once.
    wild = F.regexp_replace(text, r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+", WILD)
    return F.transform(F.split(wild, "\n"), lambda line: F.array_remove(F.split(line, SEPARATORS), ""))


def lead_tokens(line: Column) -> Column:
    """A line's leading tokens and the one after them, found without reading on; null without tokens."""
    token, gap = r"[^\x20\x09-\x0D]++", r"[\x20\x09-\x0D]++"
    lead = F.regexp_extract(line, f"^(?:{gap})?({token}(?:{gap}{token}){{0,{LEADING_TOKENS}}})", 1)
    return F.when(lead != "", F.get(lines_as_tokens(lead), 0))


def lead_key(tokens: Column) -> Column:
    return F.xxhash64(F.slice(tokens, 1, LEADING_TOKENS))


def key_around(tokens: Column, field: int) -> Column:
    """A key of what stands around one leading token; null unless those are all words."""
    others = [F.get(tokens, i) for i in range(LEADING_TOKENS + 1) if i != field]
    return F.when(reduce(and_, [t != WILD for t in others]), F.xxhash64(F.lit(field), *others))


def busy_leads(leads: DataFrame, least: int) -> DataFrame:
    """Of the leading ``tokens`` of all lines, those that enough lines share: their key ``lead`` and the place ``field`` of a wild token, if any.

    A token is wild only if ``least`` different ones stand between the same words.
    """
    around = [key_around(F.col("tokens"), i).alias(f"around{i}") for i in range(LEADING_TOKENS)]
    keys = leads.select(lead_key(F.col("tokens")).alias("lead"), *around)
    keys = cut_lineage(keys.groupBy(*keys.columns).agg(F.count("*").alias("n")), "leads")
    places = keys.select("lead", "n", F.posexplode(F.array(*keys.columns[1:-1])).alias("field", "around")).where("around is not null")
    shared = places.groupBy("around").agg(F.sum("n").alias("shared"), F.count("*").alias("values")).where(F.col("values") >= least)
    fields = places.join(shared, "around").groupBy("lead").agg(F.max(F.struct("shared", "field")).alias("best"))
    own = keys.groupBy("lead").agg(F.sum("n").alias("own")).join(fields, "lead", "left")
    is_field = F.col("own") < F.greatest(F.lit(least), FIELD_SHARE * F.col("best.shared"))
    return own.select("lead", "own", F.when(is_field, F.col("best.field")).alias("field")).where((F.col("own") >= least) | F.col("field").isNotNull()).drop("own")


def leaf(of: Column) -> Column:
    return F.xxhash64(F.size(of), F.slice(of, 1, LEADING_TOKENS))


def recurring_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """The lines to drop, as (doc_id, drop) with the positions of the lines in their document."""
    docs = docs.where("doc_id is not null")
    raw = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).withColumn("tokens", lead_tokens(F.col("line"))).where("tokens is not null")

    # Most lines begin like few others and end here; only the rest is parsed to its end.
    # The leads grow with the corpus, so they are never broadcast.
    busy = cut_lineage(busy_leads(raw.select("tokens"), least), "busy_leads")
    parsed = raw.select("doc_id", "line_no", "line", lead_key(F.col("tokens")).alias("lead")).join(busy.hint("merge"), "lead").withColumn("tokens", F.get(lines_as_tokens(F.col("line")), 0))
    parsed = parsed.withColumn("tokens", F.when(F.col("field").isNull(), F.col("tokens")).otherwise(F.transform("tokens", lambda t, i: F.when(i == F.col("field"), WILD).otherwise(t))))
    lines = cut_lineage(parsed.select("doc_id", "line_no", leaf(F.col("tokens")).alias("leaf"), "tokens", F.xxhash64("tokens").alias("same")), "lines")

    # Equal lines are counted first, so a line that a third of all documents have is one row.
    distinct = lines.groupBy("leaf", "same").agg(F.count("*").alias("n"), F.first("tokens").alias("tokens"))
    at = distinct.select("leaf", "n", F.posexplode("tokens").alias("at", "token")).groupBy("leaf", "at", "token").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    common = at.groupBy("leaf").agg(F.collect_list(F.struct(F.xxhash64("at", "token").alias("key"), "n")).alias("common"))
    common = common.select("leaf", F.col("common.key").alias("keys"), F.col("common.n").alias("counts"))
    count = F.transform("tokens", lambda t, i: F.when(t != WILD, F.coalesce(F.get("counts", F.array_position("keys", F.xxhash64(i, t)).cast("int") - 1), F.lit(0))))
    # Tokens with digits are equal in all lines of a template, so only the others need a share.
    n_frame = F.ceil(FIXED_SHARE * F.size(F.filter("tokens", lambda t: t != WILD))).cast("int")
    frame = F.get(F.sort_array(F.filter("count", lambda n: n.isNotNull()), asc=False), n_frame - 1)
    # Written down, or the counts would be looked up again for every token below.
    counted = cut_lineage(distinct.join(common, "leaf").select("leaf", "same", "tokens", count.alias("count")).withColumn("frame", frame), "token_counts").where("frame > 0")
    general = lambda limit: F.xxhash64(F.transform("tokens", lambda t, i: F.when(F.get("count", i) >= limit, t).otherwise(WILD)))
    own = general(F.greatest(F.lit(1), FIELD_SHARE * F.col("frame")))
    parsed = counted.select("leaf", "same", F.array_distinct(F.array(own, general(F.col("frame")))).alias("templates"))

    found = lines.select("doc_id", "line_no", "leaf", "same").join(parsed, ["leaf", "same"])
    found = cut_lineage(found.select("doc_id", "line_no", "leaf", F.posexplode("templates").alias("rank", "template")), "templates")
    per_document = found.groupBy("leaf", "template", "doc_id").agg(F.lit(1).alias("one"))
    recurring = per_document.groupBy("leaf", "template").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where(F.col("n") >= least)
    # A template that a third of all documents have is spread over several tasks.
    recurring = recurring.select("leaf", "template", "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    found = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
    # The first document of a line's own template keeps the line, whatever else shares the frame.
    lines_where = lambda condition: F.collect_set(F.when(F.expr(condition), F.col("line_no")))
    judged = found.join(recurring, ["leaf", "template", "part"]).groupBy("doc_id").agg(lines_where("doc_id != first").alias("drop"), lines_where("doc_id = first and rank = 0").alias("keep"))
    return judged.select("doc_id", F.array_except("drop", "keep").alias("drop")).where(F.size("drop") > 0)


def drop_recurring_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Drop the instances of templates that at least ``least`` documents have from ``docs`` (doc_id, text, ...).

    The document with the smallest doc_id keeps its lines, so no text is lost.  All
    columns are returned with ``text`` changed, and ``n_dropped`` is added, in place of
    any column of that name.  Null texts stay null.  Rows without a doc_id are returned
    as they are and don't count; rows that share one count as one document and lose the
    same positions.
    """
    docs = docs.drop("n_dropped")
    drop = cut_lineage(recurring_lines(docs.select("doc_id", "text"), least), "dropped_lines")
    drop = drop.select(F.col("doc_id").alias("_of"), F.col("drop").alias("_drop"))
    # Up to one row for each document, so it is never broadcast.
    joined = docs.join(drop.hint("merge"), F.col("doc_id") == F.col("_of"), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_drop", i)), "\n")
    text = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(kept)
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns], F.coalesce(F.size("_drop"), F.lit(0)).alias("n_dropped"))
