"""Usable log rows, their reward and the rounded cost the policy learns from.

A row is usable when date, hour, adunit, upr, yield and fill_rate are present
and no metric is NaN.  Everything else (negative yields, fill rates above one,
hour 24, padded ad units) is kept as delivered.

reward = yield * fill_rate.  The cost is the reward rounded to four decimals,
half to even, and negated.  It is carried as the integer ``cost_e4`` (cost times
10,000) so that sums are exact and independent of partitioning, and so that a
zero cost is never written as -0.0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("date", "hour", "adunit", "upr", "yield", "fill_rate")
NUMERIC_COLUMNS = ("upr", "yield", "fill_rate")


def is_usable() -> Column:
    present = [F.col(c).isNotNull() for c in REQUIRED_COLUMNS]
    not_nan = [~F.isnan(F.col(c)) for c in NUMERIC_COLUMNS]
    return reduce(lambda a, b: a & b, present + not_nan)


def reward_col() -> Column:
    return F.col("yield") * F.col("fill_rate")


def cost_e4_of(reward: Column) -> Column:
    """Negated reward in units of 1e-4, rounded half to even (``rint``)."""
    return (-F.rint(reward * F.lit(10000.0))).cast("bigint")


def rounded(value: Column) -> Column:
    """``value`` to four decimals, half to even as the cost; negative zero becomes zero."""
    return F.rint(value * F.lit(10000.0)) / F.lit(10000.0) + F.lit(0.0)


def cost_of(cost_e4: Column) -> Column:
    return cost_e4 / F.lit(10000.0)


def with_reward(df: DataFrame) -> DataFrame:
    """Add ``reward``, ``cost_e4`` and ``cost`` to rows that are known usable."""
    return (
        df.withColumn("reward", reward_col())
        .withColumn("cost_e4", cost_e4_of(F.col("reward")))
        .withColumn("cost", cost_of(F.col("cost_e4")))
    )


def usable_rows(log: DataFrame) -> DataFrame:
    """Usable rows of a feedback log, repeats kept, with reward and cost."""
    return with_reward(log.where(is_usable()))


def distinct_observations(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per observation: repeated deliveries removed.

    Copies of an observation share its ``log_id`` and are identical in every
    column, so a distinct over ``log_id`` plus the columns a job needs equals
    removing exact repeats.  Naming the columns keeps the others out of the
    shuffle, and the distinct is a keys-only hash aggregation.
    """
    if columns is None:
        return log.dropDuplicates(["log_id"])
    keep = ["log_id", *[c for c in columns if c != "log_id"]]
    return log.select(*keep).distinct()


TRAINING_COLUMNS = ["log_id", "date", "hour", "adunit", "upr", "yield", "fill_rate"]
