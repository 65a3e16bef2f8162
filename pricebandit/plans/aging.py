"""How fast a pricing model loses its value after training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebandit.functions.adunit import add_placement
from pricebandit.operators.context import CONTEXT_COLS
from pricebandit.operators.policy import FEATURES, ips_cells, table_policy
from pricebandit.session import cut_lineage

_CELL = [*CONTEXT_COLS, "upr"]


def monthly_cells(rows: DataFrame) -> DataFrame:
    """Rows and cost per context, price and month, for rows whose placement parses; written down."""
    cells = rows.groupBy(F.trunc("date", "month").alias("month"), *_CELL).agg(F.count(F.lit(1)).alias("n_price"), F.sum("cost_e4").alias("sum_cost_e4"))
    return cut_lineage(add_placement(cells).where("page_type is not null and ad_position is not null"), "monthly_cells")


def _with_contexts(cells: DataFrame, period: str) -> DataFrame:
    return cells.withColumn("n_context", F.sum("n_price").over(Window.partitionBy(*CONTEXT_COLS, period)))


def quarterly_models(monthly: DataFrame) -> DataFrame:
    """A table policy for each quarter with rows but the first, fitted on all rows before it.

    The months are added up once, as running sums of each context and price; a sum serves
    all quarters up to the next one in which its context has that price again.
    """
    quarter = F.trunc("month", "quarter")
    starts = sorted(r["q"] for r in monthly.select(quarter.alias("q")).distinct().collect())[1:]
    sums = monthly.groupBy(*_CELL, "page_type", "ad_position", quarter.alias("quarter")).agg(F.sum("n_price").alias("n_price"), F.sum("sum_cost_e4").alias("sum_cost_e4"))
    # Dealt out by context, so that none of the windows needs another shuffle.
    sums = sums.repartition(*CONTEXT_COLS)
    in_time = Window.partitionBy(*_CELL).orderBy("quarter")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    running = sums.select(
        *_CELL, "page_type", "ad_position", "quarter", F.col("n_price").alias("_new"),
        F.sum("n_price").over(so_far).alias("n_price"), F.sum("sum_cost_e4").over(so_far).alias("sum_cost_e4"), F.lead("quarter").over(in_time).alias("next"),
    )
    # A context's rows before each start are counted here, while a sum is still one row and
    # not one for each quarter it serves; so nothing has to be sorted after that.
    in_context = Window.partitionBy(*CONTEXT_COLS)
    before = [F.struct(F.lit(q).alias("trained_until"), F.sum(F.when(F.col("quarter") < F.lit(q), F.col("_new"))).over(in_context).alias("n_context")) for q in starts]
    counted = running.withColumn("_starts", F.array(*before).cast("array<struct<trained_until:date,n_context:bigint>>"))
    serves = F.filter("_starts", lambda s: (s["trained_until"] > F.col("quarter")) & (F.col("next").isNull() | (s["trained_until"] <= F.col("next"))))
    fitted = counted.select(*_CELL, "page_type", "ad_position", "n_price", "sum_cost_e4", F.inline(serves))
    return table_policy(ips_cells(fitted, ["trained_until", *FEATURES]), FEATURES, ["trained_until"])


def aging_backtest(rows: DataFrame) -> DataFrame:
    """Try every quarterly model on each month from its quarter on.

    ``rows`` are usable rows with calendar features.  Returns a row per model and month:
    trained_until, month, age_months, rows and logged_cost of the month, and matched_rows
    and policy_cost of the rows whose price is the model's choice; the cost is null where
    none is.  Propensities are counted within the month.
    """
    monthly = monthly_cells(rows)
    models = cut_lineage(quarterly_models(monthly), "quarterly_models")
    trial = cut_lineage(ips_cells(_with_contexts(monthly, "month"), ["month", *FEATURES]), "monthly_trials")

    later = F.col("trained_until") <= F.col("month")
    seen = models.where("day is not null").select("trained_until", *FEATURES, "upr")
    chosen = trial.join(seen, [*FEATURES, "upr"]).where(later)
    fallback = models.where("day is null").select("trained_until", "upr")
    # The fallback price counts only for combinations that the model doesn't know.
    others = trial.join(fallback, "upr").where(later).join(seen.select("trained_until", *FEATURES), ["trained_until", *FEATURES], "left_anti")
    measures = ["trained_until", "month", "n", "num_e4", "weight_n"]
    matched = chosen.select(*measures).unionByName(others.select(*measures)).groupBy("trained_until", "month").agg(
        F.sum("n").alias("matched_rows"), (F.sum("num_e4").cast("double") / F.sum("weight_n") / F.lit(10000.0)).alias("policy_cost")
    )
    months = trial.groupBy("month").agg(F.sum("n").alias("rows"), (F.sum("sum_cost_e4") / F.sum("n") / F.lit(10000.0)).alias("logged_cost"))
    # One row per model and month, a few hundred in ten years.
    pairs = months.join(F.broadcast(fallback.select("trained_until")), later)
    return pairs.join(matched, ["trained_until", "month"], "left").select(
        "trained_until", "month", F.months_between("month", "trained_until").cast("int").alias("age_months"), "rows", "logged_cost",
        F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"), "policy_cost",
    )
