"""Allow or block URLs by listed rules, and by what the listed URLs have in common.

A listed rule names a host, with all its subdomains, and a path beginning.  URLs that no
rule fits are judged by association rules: FP-growth mines which combinations of URL
tokens go with a verdict among labelled URLs.  Rare or unsure combinations are pruned, as
are those that a more general one makes superfluous.  Each remaining rule is indexed
under its rarest token, so a URL is compared only with rules that may fit.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebandit.session import cut_lineage

#: Share of the labelled URLs that must hold a combination together with its verdict.
MIN_SUPPORT = 0.01
#: Share of the URLs with a combination that must have its verdict.
MIN_CONFIDENCE = 0.8
DEFAULT_VERDICT = "allow"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)\??([^#]*)"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path from its first slash on, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of ``rules`` (like ``example.net/en/``) that fits, else null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        of_host, slash, start = rule.partition("/")
        fits = ((host == of_host) | F.endswith(host, F.lit("." + of_host))) & F.startswith(path, F.lit(slash + start))
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def url_tokens(url: Column) -> Column:
    """What may tell URLs apart, at most one token of each kind, with digits made equal.

    The kinds are the top-level domain, the domain, the host below it, the first and
    the last part of the path, the file type, and the first name in the query.
    """
    host, query = url_host(url), F.coalesce(F.regexp_extract(url, _PARTS, 3), F.lit(""))
    folders = F.filter(F.split(url_path(url), "/"), lambda x: x != "")
    last = F.coalesce(F.try_element_at(folders, F.lit(-1)), F.lit(""))
    kinds = {
        "top": F.regexp_extract(host, r"([^.]+)$", 1),
        "domain": F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1),
        "below": F.regexp_extract(host, r"^(.+)\.[^.]+\.[^.]+$", 1),
        "folder": F.when(F.size(folders) > 1, F.get(folders, F.lit(0))),
        "page": F.regexp_extract(last, r"^([^.]*)", 1),
        "type": F.regexp_extract(last, r"\.([^.]+)$", 1),
        "query": F.regexp_extract(query, r"^([^=&]+)", 1),
    }
    tokens = [F.when(value != "", F.concat(F.lit(kind + " "), F.regexp_replace(value, r"[0-9]+", "0"))) for kind, value in kinds.items()]
    return F.array_compact(F.array(*tokens))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules from URL tokens to verdicts, learned from ``labelled`` (url, verdict).

    Equal rows count once, and rows with a null are left out.  Returns the inverted index:
    token, the rarest of the rule's tokens; tokens, all of them; verdict, confidence, support.
    """
    known = labelled.select("url", "verdict").where("url is not null and verdict is not null").distinct()
    verdict = F.concat(F.lit("verdict "), F.col("verdict"))
    baskets = cut_lineage(known.select(F.array_append(url_tokens(F.col("url")), verdict).alias("items")), "url_tokens")
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.select(F.col("antecedent").alias("tokens"), F.get("consequent", F.lit(0)).alias("verdict"), "confidence", "support")
    found = found.where(F.startswith("verdict", F.lit("verdict "))).withColumn("verdict", F.substring_index("verdict", " ", -1))
    rules = cut_lineage(found.withColumn("rule", F.array_join(F.array_sort("tokens"), "\n")), "url_rules")

    # A rule is superfluous if one with fewer of its tokens says the same as surely.
    parts = rules.select("rule", "tokens", "verdict", "confidence", F.explode("tokens").alias("token"))
    wider = parts.select("token", "verdict", F.col("tokens").alias("fewer"), F.col("confidence").alias("as_sure"))
    within = (F.size("fewer") < F.size("tokens")) & (F.size(F.array_except("fewer", "tokens")) == 0) & (F.col("as_sure") >= F.col("confidence"))
    superfluous = parts.join(wider, ["token", "verdict"]).where(within).select("rule", "verdict").distinct()

    frequency = model.freqItemsets.where(F.size("items") == 1).select(F.get("items", F.lit(0)).alias("token"), "freq")
    rarest = parts.select("rule", "token").distinct().join(frequency, "token").groupBy("rule").agg(F.min_by("token", F.struct("freq", "token")).alias("token"))
    return rules.join(superfluous, ["rule", "verdict"], "left_anti").join(rarest, "rule").select("token", "tokens", "verdict", "confidence", "support")


def associated_verdicts(urls: DataFrame, index: DataFrame) -> DataFrame:
    """The verdict of the surest fitting rule of ``index`` for each distinct url; others are left out.

    Equally sure rules are told apart by support, then by verdict in alphabetical order.
    """
    tokens = urls.select("url").where("url is not null").distinct().withColumn("of_url", url_tokens(F.col("url")))
    fitting = tokens.withColumn("token", F.explode("of_url")).join(index, "token").where(F.size(F.array_except("tokens", "of_url")) == 0)
    best = F.min_by("verdict", F.struct(-F.col("confidence"), -F.col("support"), F.col("verdict")))
    return fitting.groupBy("url").agg(best.alias("verdict"))


def judge_urls(pages: DataFrame, block: Iterable[str], allow: Iterable[str]) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (url); columns of these names are replaced.

    The longest fitting rule of both lists decides.  All other URLs are judged by rules
    mined from the URLs that the lists decide, and allowed if none of those fits.  A null
    URL has an empty host and path and is allowed.
    """
    block, allow = set(block), set(allow)
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path, "rule": listed_rule(host, path, block | allow)})
    of_rule = F.when(F.col("rule").isin(sorted(block)), "block").otherwise("allow")
    index = cut_lineage(mine_rules(pages.where("rule is not null").select("url", of_rule.alias("verdict"))), "url_index")
    learned = associated_verdicts(pages.where("rule is null"), index).where(F.col("verdict") != DEFAULT_VERDICT)
    learned = cut_lineage(learned, "url_verdicts").withColumnRenamed("verdict", "learned")
    verdict = F.when(F.col("rule").isNotNull(), of_rule).otherwise(F.coalesce("learned", F.lit(DEFAULT_VERDICT)))
    return pages.join(learned, "url", "left").withColumn("verdict", verdict).drop("learned")
