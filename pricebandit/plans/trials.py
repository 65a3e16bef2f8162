"""Plan which prices to try, so that rarely tried ones catch up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebandit.functions.reward import rounded


def trials_per_price(trials: DataFrame, contexts: DataFrame) -> DataFrame:
    """How many of an ad unit's contexts each of its prices gets.

    ``trials`` has adunit, upr and log_trials, ``contexts`` adunit and the number of its
    ``contexts``.  The numbers are those of handing out one context after the other to the
    price with the fewest trials so far, the lower one of equals.  That fills up the prices
    with the fewest trials to one level: a price takes part if the contexts suffice to
    lift all below it to where it is, and those left over go to the lowest prices.
    """
    by_trials = Window.partitionBy("adunit").orderBy("log_trials", "upr")
    rank, so_far = F.row_number().over(by_trials), F.sum("log_trials").over(by_trials.rowsBetween(Window.unboundedPreceding, 0))
    filled = trials.join(contexts, "adunit").withColumn("_in", rank * F.col("log_trials") - so_far <= F.col("contexts"))
    taking_part = Window.partitionBy("adunit", "_in")
    total = F.sum("log_trials").over(taking_part) + F.col("contexts")
    filled = filled.withColumns({"_total": total, "_prices": F.count(F.lit(1)).over(taking_part), "_place": F.row_number().over(taking_part.orderBy("upr"))})
    extra = F.when(F.col("_place") <= F.col("_total") % F.col("_prices"), 1).otherwise(0)
    planned = F.when(F.col("_in"), F.floor(F.expr("_total div _prices")) + extra - F.col("log_trials")).otherwise(0).cast("bigint")
    return filled.select("adunit", "upr", "log_trials", "contexts", planned.alias("planned_trials"))


def plan_trials(rows: DataFrame, contexts: DataFrame, seed: int) -> DataFrame:
    """A price to try for each distinct complete context (date, adunit, hour).

    ``rows`` are distinct usable log rows; prices count as equal to four decimals.  Which
    contexts get which price follows from hashes of ``seed`` and the context, so it is
    random but the same under any partitioning.  Adds upr, log_trials, planned_trials and
    probability; they are null for ad units without a logged price.
    """
    contexts = contexts.select("date", "adunit", "hour").dropna().distinct()
    trials = rows.groupBy("adunit", rounded(F.col("upr")).alias("upr")).agg(F.count(F.lit(1)).alias("log_trials"))
    plan = trials_per_price(trials, contexts.groupBy("adunit").agg(F.count(F.lit(1)).alias("contexts"))).where("planned_trials > 0")
    plan = plan.withColumn("_last", F.sum("planned_trials").over(Window.partitionBy("adunit").orderBy("upr").rowsBetween(Window.unboundedPreceding, 0)))
    # An ad unit has one context for each hour of the period, so its window stays small.
    shuffled = Window.partitionBy("adunit").orderBy(F.xxhash64(F.lit(seed), "date", "adunit", "hour"), "date", "hour")
    placed = contexts.withColumn("_place", F.row_number().over(shuffled)).alias("c")
    mine = (F.col("c.adunit") == F.col("p.adunit")) & (F.col("_place") <= F.col("_last")) & (F.col("_place") > F.col("_last") - F.col("planned_trials"))
    return placed.join(plan.alias("p"), mine, "left").select(
        "c.date", "c.adunit", "c.hour", "upr", "log_trials", "planned_trials", (F.col("planned_trials") / F.col("contexts")).alias("probability")
    )
