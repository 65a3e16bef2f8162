"""Policy learning and scoring.

Training works on *cells*: one row per feature combination and price with the
number of rows ``n``, the inverse-propensity weight ``weight = sum(1/p)`` and the
self-normalised cost ``est_cost = sum(cost/p) / sum(1/p)``.  Because a row's
``1/p`` is ``n_context / n_price``, both sums are exact rationals of integers;
they are accumulated as integers and decimals, so results never depend on how
the log is partitioned or ordered.

Two policies are learned from the cells:

* the *table policy*: per feature combination, the price with the lowest
  ``est_cost`` (ties to the lower price), plus a fallback price for unseen
  combinations;
* the *linear policy*: per price, a ridge regression of ``est_cost`` on one-hot
  features, weighted by ``weight``.  Its sufficient statistics (the observed pairs of
  feature values and the right-hand side) are aggregated on the cluster; each price's
  system is then solved in one task.  It prices combinations never logged.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebandit.functions.adunit import add_placement
from pricebandit.operators.context import context_cells, usable_with_context
from pricebandit.operators.keys import join_null_safe

FEATURES = ["day", "hour", "is_holiday", "is_weekend", "page_type", "ad_position"]

# Exact integers, and the fractions between them.
_WHOLE = "decimal(38,0)"
_FRACTION = "decimal(38,22)"


def training_context_cells(rows: DataFrame) -> DataFrame:
    """Context cells of usable rows whose placement parses, with placement columns."""
    cells = add_placement(context_cells(rows))
    return cells.where(F.col("page_type").isNotNull() & F.col("ad_position").isNotNull())


def training_cells_from_log(log: DataFrame, holidays: DataFrame) -> DataFrame:
    return training_context_cells(usable_with_context(log, holidays))


def ips_cells(ctx_cells: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Aggregate context cells to ``(features, upr)`` cells with IPS estimates.

    Each context adds ``sum_cost_e4 * n_context / n_price`` to the numerator of the
    cost.  The sum stays exact: ``whole_e4`` is its integer part and ``parts`` lists
    the remainders, one per divisor.  ``num_e4`` is the same number to eleven decimals.
    """
    keys = [*(features or FEATURES), "upr"]
    amount = F.col("sum_cost_e4").cast(_WHOLE) * F.col("n_context")
    terms = ctx_cells.groupBy(*keys, F.col("n_price").alias("divisor")).agg(
        F.sum("n_price").alias("n"),
        F.sum("n_context").alias("weight_n"),
        F.sum(amount).cast(_WHOLE).alias("amount"),
        F.sum("sum_cost_e4").alias("sum_cost_e4"),
    )
    return _add_up(terms, keys)


def _add_up(terms: DataFrame, keys: list[str]) -> DataFrame:
    """Price cells from ``terms``, which hold one ``amount`` per key and ``divisor``."""
    rest = F.col("amount") % F.col("divisor")
    whole = (F.col("amount") - rest) / F.col("divisor")
    part = rest.cast("decimal(18,0)") / F.col("divisor").cast("decimal(18,0)")
    out = terms.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("weight_n").alias("weight_n"),
        F.sum(whole.cast(_WHOLE)).cast(_WHOLE).alias("whole_e4"),
        F.collect_list(F.when(rest != 0, F.struct("divisor", rest.cast("bigint").alias("rest")))).alias("parts"),
        F.sum(part).cast("decimal(22,11)").alias("_part"),
        F.sum("sum_cost_e4").alias("sum_cost_e4"),
    )
    num_e4 = F.col("whole_e4").cast("decimal(26,0)") + F.col("_part")
    return out.withColumn("num_e4", num_e4).drop("_part").withColumns(
        {
            "weight": F.col("weight_n").cast("double"),
            "est_cost": F.col("num_e4").cast("double") / F.col("weight_n") / F.lit(10000.0),
        }
    )


def _cheaper(x: Column, y: Column) -> Column:
    """Whether price cell ``x`` has a lower cost than ``y``, as exact fractions.

    Both are multiplied by both weights.  What the remainders add up to is split once
    more into integers and fractions; a sum of fractions that is an integer but for the
    error of their 22 decimals is that integer.
    """
    scaled = lambda cell, weight: F.transform(
        cell["parts"],
        lambda p: F.struct((p["rest"].cast("decimal(19,0)") * weight.cast("decimal(19,0)")).cast(_WHOLE).alias("amount"), p["divisor"].cast("decimal(15,0)").alias("divisor")),
    )
    parts = F.concat(scaled(x, y["weight_n"]), scaled(y, -x["weight_n"]))
    whole = F.aggregate(
        parts, F.lit(0).cast(_WHOLE), lambda total, p: (total + (p["amount"] - p["amount"] % p["divisor"]) / p["divisor"]).cast(_WHOLE)
    )
    fraction = F.aggregate(
        parts, F.lit(0).cast(_FRACTION), lambda total, p: (total + (p["amount"] % p["divisor"]).cast(_FRACTION) / p["divisor"]).cast(_FRACTION)
    )
    apart = (x["whole_e4"] * y["weight_n"]).cast(_WHOLE) - (y["whole_e4"] * x["weight_n"]).cast(_WHOLE)
    return apart + whole + F.floor(fraction + F.lit("1e-17").cast(_FRACTION)) < 0


def cheapest(cells: DataFrame, by: list[str], carry: tuple[str, ...] = ("est_cost", "weight")) -> DataFrame:
    """Per group ``by`` the price with the lowest cost, ties to the lower price, with the columns ``carry``.

    Floating-point costs leave only the near ties, mostly one price; these are
    compared as exact fractions.
    """
    least = F.min("est_cost").over(Window.partitionBy(*by))
    near = cells.withColumn("_limit", least + F.lit(1e-9) + F.abs(least) * F.lit(1e-9)).where("est_cost <= _limit")
    fields = ["upr", *dict.fromkeys([*carry, "weight_n", "whole_e4", "parts"])]
    listed = near.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_near"))
    best = F.aggregate(
        F.slice("_near", 2, F.greatest(F.size("_near"), F.lit(1))),
        F.get("_near", F.lit(0)),
        lambda best, x: F.when(_cheaper(x, best), x).otherwise(best),
    )
    return listed.select(*by, best.alias("_best")).select(*by, *[F.col(f"_best.{c}") for c in ["upr", *carry]])


def merge_cells(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Price cells of the wider groups ``keys``, which must include ``upr``."""
    none, no_cost = F.lit(0).cast("bigint"), F.lit(0).cast(cells.schema["sum_cost_e4"].dataType)
    first = F.struct(F.lit(1).cast("bigint").alias("divisor"), F.col("whole_e4").alias("amount"), "n", "weight_n", "sum_cost_e4")
    others = F.transform(
        "parts",
        lambda p: F.struct(p["divisor"].alias("divisor"), p["rest"].cast(_WHOLE).alias("amount"), none.alias("n"), none.alias("weight_n"), no_cost.alias("sum_cost_e4")),
    )
    terms = cells.select(*keys, F.inline(F.concat(F.array(first), others))).groupBy(*keys, "divisor").agg(
        F.sum("amount").cast(_WHOLE).alias("amount"), *[F.sum(c).alias(c) for c in ("n", "weight_n", "sum_cost_e4")]
    )
    return _add_up(terms, keys)


def ips_report(cells: DataFrame, features: list[str] | None = None) -> DataFrame:
    features = features or FEATURES
    return cells.select(*features, "upr", "n", "weight", "est_cost")


def table_policy(cells: DataFrame, features: list[str] | None = None, per: list[str] | None = None) -> DataFrame:
    """Lowest-cost price per feature combination, plus the all-null fallback row.

    Costs are compared as exact fractions; equal ones go to the lower price.  The
    fallback is chosen among all prices, one row each.  ``per`` names columns of
    ``cells`` that tell several policies apart; each gets its own fallback.
    """
    features, per = features or FEATURES, per or []
    fallback = cheapest(merge_cells(cells, [*per, "upr"]), per)
    none = [F.lit(None).cast(cells.schema[f].dataType).alias(f) for f in features]
    return cheapest(cells, [*per, *features]).unionByName(fallback.select(*per, *none, "upr", "est_cost", "weight"))


def cell_totals(cells: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Rows and plain mean cost per feature combination at any price, and of all rows in an all-null row."""
    features = features or FEATURES
    totals = [F.sum("n").alias("rows"), (F.sum("sum_cost_e4") / F.sum("n") / F.lit(10000.0)).alias("mean_cost")]
    none = [F.lit(None).cast(cells.schema[f].dataType).alias(f) for f in features]
    return cells.groupBy(*features).agg(*totals).unionByName(cells.agg(*totals).select(*none, "rows", "mean_cost"))


def look_up(
    contexts: DataFrame, policy: DataFrame, columns: list[str], features: list[str] | None = None, fallback_flag: str | None = None
) -> DataFrame:
    """Attach ``columns`` of the policy's row for each context's feature combination.

    A combination the policy has not seen gets the fallback row's values, and true in
    the column ``fallback_flag`` if one is named.  The policy has one row per logged
    combination, far fewer than contexts; the fallback is one row and is broadcast.
    """
    features = features or FEATURES
    any_feature = reduce(lambda a, b: a | b, [F.col(f).isNotNull() for f in features])
    seen = policy.where(any_feature).select(*features, F.struct(*columns).alias("_seen"))
    # At most one fallback row: joined on a constant key and broadcast.
    fallback = policy.where(~any_feature).select(F.lit(0).alias("_fk"), F.struct(*columns).alias("_fallback"))
    out = join_null_safe(contexts, seen, features, "left").withColumn("_fk", F.lit(0))
    out = out.join(F.broadcast(fallback), "_fk", "left")
    found = {c: F.when(F.col("_seen").isNotNull(), F.col(f"_seen.{c}")).otherwise(F.col(f"_fallback.{c}")) for c in columns}
    if fallback_flag:
        found[fallback_flag] = F.col("_seen").isNull()
    return out.withColumns(found).drop("_seen", "_fallback", "_fk")


def choose_prices(
    contexts: DataFrame, policy: DataFrame, features: list[str] | None = None, price_col: str = "upr"
) -> DataFrame:
    """Each context's price in a table policy; the fallback price for combinations it has not seen.

    A combination with a null feature counts as unseen unless the policy lists it.
    """
    return look_up(contexts, policy.withColumnRenamed("upr", price_col), [price_col], features)


def policy_value(cells: DataFrame, policy: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Self-normalised IPS value of a table policy on the rows behind ``cells``.

    One row: ``rows``, ``logged_cost``, ``matched_rows``, ``policy_cost`` and
    ``improvement``.  Rows are matched when their price is the policy's choice
    for their combination (the fallback for unseen combinations).
    """
    features = features or FEATURES
    combos = cells.select(*features).distinct()
    chosen = choose_prices(combos, policy, features, "_choice")
    matched = join_null_safe(cells, chosen, features).where(F.col("upr") == F.col("_choice"))
    totals = cells.agg(
        F.sum("n").alias("rows"),
        F.sum("sum_cost_e4").alias("_cost_e4"),
        F.lit(None).cast("bigint").alias("matched_rows"),
        F.lit(None).cast("decimal(38,6)").alias("_num"),
        F.lit(None).cast("bigint").alias("_w"),
    )
    hits = matched.agg(
        F.lit(None).cast("bigint").alias("rows"),
        F.lit(None).cast("bigint").alias("_cost_e4"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.sum("num_e4").cast("decimal(38,6)").alias("_num"),
        F.sum("weight_n").cast("bigint").alias("_w"),
    )
    both = totals.unionByName(hits).agg(
        F.max("rows").alias("rows"),
        F.max("_cost_e4").alias("_cost_e4"),
        F.max("matched_rows").alias("matched_rows"),
        F.max("_num").alias("_num"),
        F.max("_w").alias("_w"),
    )
    return both.select(
        "rows",
        (F.col("_cost_e4") / F.col("rows") / F.lit(10000.0)).alias("logged_cost"),
        "matched_rows",
        (F.col("_num").cast("double") / F.col("_w") / F.lit(10000.0)).alias("policy_cost"),
    ).withColumn("improvement", F.col("logged_cost") - F.col("policy_cost"))


# ---------------------------------------------------------------------------
# Linear policy


def _feature_tokens(features: list[str]) -> Column:
    return F.array(
        F.struct(F.lit("intercept").alias("feature"), F.lit("").alias("value")),
        *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features],
    )


_COEF_SCHEMA = T.StructType(
    [
        T.StructField("upr", T.DoubleType()),
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("coef", T.DoubleType()),
    ]
)


def solve_one_hot(i: np.ndarray, j: np.ndarray, shared: np.ndarray, own: np.ndarray, rhs: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """Solve the normal equations of one-hot columns, ``feature`` naming each column's feature.

    ``own`` is the diagonal of the symmetric matrix, and ``shared`` its entries at (i, j),
    each pair once.  No row has two values of one feature, so a feature's own block is
    diagonal.  The feature with most values is eliminated through that diagonal, and only
    a system of the size of all others is solved: thousands of page types cost no more
    than their products with the few other values.
    """
    names, counts = np.unique(feature, return_counts=True)
    large = feature == names[counts.argmax()]
    place = np.where(large, np.cumsum(large), np.cumsum(~large)) - 1
    i, j = np.where(large[i], j, i), np.where(large[i], i, j)
    both = ~large[j]
    system, across = np.diag(own[~large]), np.zeros(((~large).sum(), large.sum()))
    system[place[i[both]], place[j[both]]] = system[place[j[both]], place[i[both]]] = shared[both]
    across[place[i[~both]], place[j[~both]]] = shared[~both]
    scaled = across / own[large]
    system -= scaled @ across.T
    reduced = rhs[~large] - scaled @ rhs[large]
    out = np.empty(len(rhs))
    try:
        out[~large] = np.linalg.solve(system, reduced)
    except np.linalg.LinAlgError:
        out[~large] = np.linalg.lstsq(system, reduced, rcond=None)[0]
    out[large] = (rhs[large] - across.T @ out[~large]) / own[large]
    return out


def _solve_price(penalty: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        single = pdf["b_feature"].isna()
        values, pairs = pdf[single], pdf[~single]
        index = pd.Series(range(len(values)), pd.MultiIndex.from_frame(values[["a_feature", "a_value"]]))
        place = lambda side: index.reindex(pd.MultiIndex.from_frame(pairs[[f"{side}_feature", f"{side}_value"]])).to_numpy(int)
        feature = values["a_feature"].to_numpy(str)
        own = values["w"].to_numpy() + np.where(feature == "intercept", 0.0, penalty)
        coef = solve_one_hot(place("a"), place("b"), pairs["s"].to_numpy(), own, values["s"].to_numpy(), feature)
        return pd.DataFrame({"upr": pdf["upr"].iloc[0], "feature": feature, "value": values["a_value"].to_numpy(), "coef": coef})

    return solve


def fit_ridge(cells: DataFrame, features: list[str] | None = None, penalty: float = 1.0) -> DataFrame:
    """Per-price ridge regression of ``est_cost`` on one-hot features.

    For each price, minimise ``sum_c weight_c (est_cost_c - b - sum_j w_j)^2 +
    penalty * sum w_j^2`` over its cells; the intercept ``b`` is not penalised.
    Returns ``(upr, feature, value, coef)`` with ``feature='intercept'`` and
    ``value=''`` for ``b``.  A cell adds its weight to each pair of its values once,
    since the Gram matrix is symmetric, and to each value itself.
    """
    tokens = _feature_tokens(features or FEATURES)
    none = F.struct(F.lit(None).cast("string").alias("feature"), F.lit(None).cast("string").alias("value"))
    later = lambda a, i: F.transform(F.slice("tokens", i + 2, F.size("tokens")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    pairs = F.concat(F.flatten(F.transform("tokens", later)), F.transform("tokens", lambda a: F.struct(a.alias("a"), none.alias("b"))))
    base = cells.select("upr", "weight", "est_cost", tokens.alias("tokens"))
    stats = base.select("upr", "weight", "est_cost", F.inline(pairs)).groupBy(
        "upr", F.col("a.feature").alias("a_feature"), F.col("a.value").alias("a_value"), F.col("b.feature").alias("b_feature"), F.col("b.value").alias("b_value")
    )
    stats = stats.agg(F.sum("weight").alias("w"), F.sum(F.col("weight") * F.col("est_cost")).alias("cost"))
    stats = stats.withColumn("s", F.when(F.col("b_feature").isNull(), F.col("cost")).otherwise(F.col("w"))).drop("cost")
    return stats.groupBy("upr").applyInPandas(_solve_price(penalty), schema=_COEF_SCHEMA)


def coefficient_arrays(coefs: DataFrame) -> DataFrame:
    """Reshape ``(upr, feature, value, coef)`` into one array per feature value.

    Returns ``(feature, value, prices, coefs)`` where ``prices`` lists every price
    of the model in ascending order and ``coefs`` holds the value's coefficient
    for each price (0 where the price has none).  Both dimensions are fixed by
    the vocabularies, so the table is small and its size does not grow with the log.
    """
    prices = coefs.agg(F.array_sort(F.collect_set("upr")).alias("prices")).withColumn("_ck", F.lit(0))
    per_value = coefs.groupBy("feature", "value").agg(
        F.map_from_entries(F.collect_list(F.struct("upr", "coef"))).alias("_m")
    ).withColumn("_ck", F.lit(0))
    both = per_value.join(F.broadcast(prices), "_ck")
    return both.select(
        "feature",
        "value",
        "prices",
        F.transform("prices", lambda p: F.coalesce(F.try_element_at(F.col("_m"), p), F.lit(0.0))).alias("coefs"),
    )


def score_linear(
    contexts: DataFrame, coefs: DataFrame, features: list[str] | None = None
) -> DataFrame:
    """Price each context with the linear policy: the price of lowest predicted cost.

    Scoring runs once per distinct feature combination: the coefficient arrays
    of its feature values (plus the intercept) are summed element-wise, giving
    the predicted cost of every price at once, and the first minimum (the lower
    price on ties) is chosen.  A feature value without a coefficient, or a null
    value, adds nothing.  Adds ``upr`` and ``predicted_cost``.
    """
    features = features or FEATURES
    arrays = coefficient_arrays(coefs)
    combos = contexts.select(*features).distinct()
    tokens = combos.select(*features, F.explode(_feature_tokens(features)).alias("t")).select(
        *features, F.col("t.feature").alias("feature"), F.col("t.value").alias("value")
    )
    # One row per feature value of the model.  Parsed page types and positions are
    # free text, so the size is left to Spark's statistics and adaptive execution.
    terms = tokens.join(arrays, on=["feature", "value"], how="inner")
    summed = terms.groupBy(*features).agg(
        F.first("prices").alias("prices"), F.collect_list("coefs").alias("_parts")
    )
    total = F.aggregate(
        F.col("_parts"),
        F.transform(F.col("prices"), lambda p: F.lit(0.0)),
        lambda acc, part: F.zip_with(acc, part, lambda a, b: a + b),
    )
    scored = summed.select(*features, "prices", total.alias("_pred"))
    best_at = F.array_position(F.col("_pred"), F.array_min(F.col("_pred"))).cast("int")
    best = scored.select(
        *features,
        F.element_at(F.col("prices"), best_at).alias("upr"),
        F.array_min(F.col("_pred")).alias("predicted_cost"),
    )
    return join_null_safe(contexts, best, features, "left")


def explore(
    contexts: DataFrame,
    vocab: DataFrame,
    k: int,
    epsilon: float = 0.1,
    seed: int = 0,
    key_cols: list[str] | None = None,
    greedy_col: str = "greedy_upr",
) -> DataFrame:
    """Epsilon-greedy pricing that is reproducible under any partitioning.

    Each context draws from hashes of ``seed`` and its key: one decides whether
    it explores (probability ``epsilon``), another picks a price uniformly among
    the ``k`` prices of ``vocab``.
    """
    if k <= 0:
        raise ValueError("exploration needs at least one logged price")
    key_cols = key_cols or ["date", "adunit", "hour"]
    keys = [F.col(c) for c in key_cols]
    scale = float(2**53)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit("explore"), *keys), F.lit(2**53)).cast("double") / F.lit(scale)
    pick = F.pmod(F.xxhash64(F.lit(seed), F.lit("action"), *keys), F.lit(k)).cast("int")
    out = contexts.withColumns({"explored": draw < F.lit(epsilon), "_pick": pick})
    prices = vocab.select(F.col("action_id").alias("_pick"), F.col("upr").alias("_random_upr"))
    out = out.join(prices, "_pick", "left")
    return out.withColumn(
        "upr", F.when(F.col("explored"), F.col("_random_upr")).otherwise(F.col(greedy_col))
    ).drop("_pick", "_random_upr")


def ips_cells_from_rows(rows: DataFrame, features: list[str] | None = None, p_col: str = "action_probability") -> DataFrame:
    """IPS cells from rows that carry their own logging probability and ``cost``."""
    features = features or FEATURES
    w = F.lit(1.0) / F.col(p_col)
    out = rows.groupBy(*features, "upr").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(w).alias("weight"),
        F.sum(F.col("cost") * w).alias("_num"),
    )
    return out.withColumn("est_cost", F.col("_num") / F.col("weight")).drop("_num")
