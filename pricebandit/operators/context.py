"""Pricing contexts, price counts and propensities.

A context is ``(adunit, hour, day, is_holiday, is_weekend)`` with the weekday
derived from the date.  The propensity of a logged price is its in-sample
frequency within its context, ``n_price / n_context``: unsmoothed, unclipped.

The log is aggregated once into *context cells* (one row per context and price,
with counts and exact integer cost sums).  Cells are orders of magnitude fewer
than log rows and map-side partial aggregation means a hot ad unit never lands
whole on one task; every later step (propensities, cost estimates, policies,
evaluation) works on cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebandit.functions.calendar import add_calendar_features, add_holiday_flag, weekday_of, weekend_flag
from pricebandit.functions.reward import usable_rows

CONTEXT_COLS = ["adunit", "hour", "day", "is_holiday", "is_weekend"]


def calendar_flags(log: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every log row plus ``day_num``, ``is_weekend`` and ``is_holiday``."""
    out = log.withColumn("day_num", weekday_of(F.col("date")))
    out = out.withColumn("is_weekend", weekend_flag(F.col("day_num")))
    return add_holiday_flag(out, holidays)


def usable_with_context(log: DataFrame, holidays: DataFrame) -> DataFrame:
    """Usable rows with reward, cost and the context columns."""
    return add_calendar_features(usable_rows(log), holidays)


def context_cells(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per context and price: ``n_price``, ``n_context``, ``sum_cost_e4``.

    ``rows`` must carry the context columns, ``upr`` and ``cost_e4``.
    """
    keys = keys or CONTEXT_COLS
    cells = rows.groupBy(*keys, "upr").agg(
        F.count(F.lit(1)).alias("n_price"),
        F.sum("cost_e4").alias("sum_cost_e4"),
    )
    return cells.withColumn("n_context", F.sum("n_price").over(Window.partitionBy(*keys)))


def weighted_context_cells(rows: DataFrame, weight: str) -> DataFrame:
    """Context cells in which each row counts ``weight`` times, a positive integer."""
    cells = rows.groupBy(*CONTEXT_COLS, "upr").agg(
        F.sum(weight).alias("n_price"),
        F.sum(F.col("cost_e4").cast("decimal(19,0)") * F.col(weight)).cast("decimal(38,0)").alias("sum_cost_e4"),
    )
    return cells.withColumn("n_context", F.sum("n_price").over(Window.partitionBy(*CONTEXT_COLS)))


def context_counts(log: DataFrame, holidays: DataFrame) -> DataFrame:
    cells = context_cells(usable_with_context(log, holidays))
    return cells.select(*CONTEXT_COLS, "upr", "n_price", "n_context")


def with_propensity(rows: DataFrame, cells: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Attach ``action_probability`` to each row by joining its cell.

    The join is on the full cell key, so a context that holds a large share of
    the log is still split across tasks by price, and adaptive execution splits
    any remaining hot key.
    """
    keys = keys or CONTEXT_COLS
    probs = cells.select(
        *keys,
        "upr",
        (F.col("n_price") / F.col("n_context")).alias("action_probability"),
    )
    return rows.join(probs, on=[*keys, "upr"], how="inner")


def action_probability(log: DataFrame, holidays: DataFrame) -> DataFrame:
    rows = usable_with_context(log, holidays)
    out = with_propensity(rows, context_cells(rows))
    return out.select(
        "log_id", "adunit", "hour", "day", "is_holiday", "is_weekend", "upr", "cost",
        "action_probability",
    )


def price_coverage(log: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per context: rows, prices tried, the largest price share, single-price flag."""
    cells = context_cells(usable_with_context(log, holidays))
    out = cells.groupBy(*CONTEXT_COLS).agg(
        F.sum("n_price").alias("rows"),
        F.count(F.lit(1)).alias("prices_tried"),
        F.max("n_price").alias("_top"),
    )
    return out.select(
        *CONTEXT_COLS,
        "rows",
        "prices_tried",
        (F.col("_top") / F.col("rows")).alias("top_share"),
        (F.col("prices_tried") == 1).alias("single_price"),
    )
