"""Compare all kinds of pricing policy on traffic that none of them has seen."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebandit.operators.context import CONTEXT_COLS
from pricebandit.operators.policy import FEATURES, choose_prices, fit_ridge, ips_cells, score_linear, table_policy
from pricebandit.operators.schedule import SLOT
from pricebandit.plans.evidence import price_slots, trusted_cell_choices
from pricebandit.plans.training import _parsed, placed_cells
from pricebandit.session import cut_lineage

POLICIES = ("one_price", "table", "linear", "own_evidence")


def policy_prices(cells: DataFrame, contexts: DataFrame) -> DataFrame:
    """The price of every policy for ``contexts`` (context columns and placement): policy, the context, upr.

    The policies are fitted on the context cells ``cells``: one price for everything, the
    table policy, the linear policy, and prices by an ad unit's own evidence.
    """
    prices = cut_lineage(ips_cells(cells), "ips_cells")
    table = cut_lineage(table_policy(prices), "policy")
    own = price_slots(contexts.select(*SLOT).distinct(), cut_lineage(trusted_cell_choices(cells), "trusted_choices"))
    chosen = [
        choose_prices(contexts, table.where("day is null")),
        choose_prices(contexts, table),
        score_linear(contexts, fit_ridge(prices)),
        contexts.join(own.select(*SLOT, "upr"), SLOT),
    ]
    return reduce(DataFrame.unionByName, [c.select(F.lit(name).alias("policy"), *CONTEXT_COLS, "upr") for name, c in zip(POLICIES, chosen)])


def compare_policies(rows: DataFrame, split_date: _dt.date) -> DataFrame:
    """Fit every policy on the rows before ``split_date`` and try it on the rest.

    ``rows`` are usable rows with calendar features.  A policy covers the rows of a
    context if the trial has its price there.  Returns policy, covered_rows, their mean
    logged_cost, and policy_cost, the mean over them of what their context's rows at the
    policy's price cost; both costs are null if nothing is covered.
    """
    before = F.col("date") < F.lit(split_date)
    fitting = cut_lineage(_parsed(placed_cells(rows.where(before))), "fitting_cells")
    trial = cut_lineage(_parsed(placed_cells(rows.where(~before))), "trial_cells")
    contexts = trial.groupBy(*CONTEXT_COLS, "page_type", "ad_position").agg(F.sum("sum_cost_e4").alias("logged_e4"))
    contexts = cut_lineage(contexts, "trial_contexts")

    tried = trial.join(contexts.select(*CONTEXT_COLS, "logged_e4"), CONTEXT_COLS)
    prices = policy_prices(fitting, contexts.select(*CONTEXT_COLS, "page_type", "ad_position"))
    # A policy without any context to price is listed too.
    names = rows.sparkSession.createDataFrame([(name,) for name in POLICIES], "policy string")
    prices = prices.unionByName(names, allowMissingColumns=True)
    found = prices.join(tried, [*CONTEXT_COLS, "upr"], "left")
    rows_covered = F.sum("n_context")
    return found.groupBy("policy").agg(
        F.coalesce(rows_covered, F.lit(0)).cast("bigint").alias("covered_rows"),
        (F.sum("logged_e4") / rows_covered / F.lit(10000.0)).alias("logged_cost"),
        (F.sum(F.col("sum_cost_e4") * (F.col("n_context") / F.col("n_price"))) / rows_covered / F.lit(10000.0)).alias("policy_cost"),
    )
