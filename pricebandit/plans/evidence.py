"""Prices from an ad unit's own history, or from the narrowest wider group that tells enough."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebandit.functions.adunit import add_placement
from pricebandit.functions.calendar import weekday_of
from pricebandit.operators.policy import cheapest, ips_cells
from pricebandit.operators.schedule import SLOT
from pricebandit.plans.training import placed_cells

#: The groups whose feedback may price a slot, narrowest first.
LEVELS = [["adunit", "day", "hour"], ["adunit", "hour"], ["adunit"], ["page_type", "ad_position"], []]
#: Rows at a price from which its cost estimate is trusted.
MIN_ROWS = 5


def trusted_choices(rows: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """The choices of :func:`trusted_cell_choices` for usable rows with calendar features."""
    return trusted_cell_choices(placed_cells(rows), min_rows)


def trusted_cell_choices(cells: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """The best trusted price of every group of every level: level, the group's columns, upr, est_cost, n.

    ``cells`` are context cells with placements.  A group needs two trusted prices
    to choose from.  All levels are added up in one aggregation of the cells;
    columns that a level doesn't use are null.
    """
    columns = ["adunit", "day", "hour", "page_type", "ad_position"]
    none = {c: F.lit(None).cast(cells.schema[c].dataType) for c in columns}
    groups = [
        F.when(F.col("page_type").isNotNull() | F.lit("page_type" not in keys), F.struct(F.lit(level).alias("level"), *[(F.col(c) if c in keys else none[c]).alias(c) for c in columns]))
        for level, keys in enumerate(LEVELS, 1)
    ]
    by = ["level", *columns]
    measures = ["upr", "n_price", "n_context", "sum_cost_e4"]
    grouped = cells.select(*measures, F.explode(F.array_compact(F.array(*groups))).alias("g")).select("g.*", *measures)
    trusted = ips_cells(grouped, by).where(F.col("n") >= min_rows)
    several = trusted.withColumn("_prices", F.count(F.lit(1)).over(Window.partitionBy(*by))).where("_prices > 1")
    return cheapest(several, by, ("est_cost", "n"))


def slots_by_own_evidence(contexts: DataFrame, choices: DataFrame) -> DataFrame:
    """Every slot of ``contexts`` with the choice of the first level that has one for it.

    Returns one row per slot: level, upr, est_cost and rows, those behind the price; all
    null where no level can choose.
    """
    complete = contexts.where(F.col("date").isNotNull() & F.col("adunit").isNotNull() & F.col("hour").isNotNull())
    return price_slots(complete.select("adunit", weekday_of(F.col("date")).alias("day"), "hour").distinct(), choices)


def price_slots(slots: DataFrame, choices: DataFrame) -> DataFrame:
    """As :func:`slots_by_own_evidence`, for distinct slots (adunit, day, hour)."""
    out = add_placement(slots)
    found = []
    for level, keys in enumerate(LEVELS, 1):
        name = f"_of_level_{level}"
        choice = choices.where(F.col("level") == level).select(*keys, F.struct("level", "upr", "est_cost", F.col("n").alias("rows")).alias(name))
        # The level of all rows has at most one choice.
        out = out.join(choice, keys, "left") if keys else out.withColumn("_k", F.lit(0)).join(F.broadcast(choice.withColumn("_k", F.lit(0))), "_k", "left")
        found.append(F.col(name))
    return out.withColumn("_best", F.coalesce(*found)).select(*SLOT, "_best.*")
