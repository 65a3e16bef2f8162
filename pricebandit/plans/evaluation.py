"""Offline evaluation of pricing policies on logged traffic.

Values are self-normalised inverse-propensity estimates: over the rows whose
logged price equals the policy's choice, ``sum(cost/p) / sum(1/p)``.  They are
computed from cells, never by re-reading the log row by row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebandit.functions.calendar import add_calendar_features
from pricebandit.functions.reward import usable_rows
from pricebandit.operators.policy import FEATURES, ips_cells, policy_value, table_policy
from pricebandit.plans.training import _parsed, placed_cells
from pricebandit.session import cut_lineage


def policy_value_estimate(log: DataFrame, holidays: DataFrame) -> DataFrame:
    rows = add_calendar_features(usable_rows(log), holidays)
    # Read by the policy fit and three parts of the estimate: written once.
    cells = cut_lineage(ips_cells(_parsed(placed_cells(rows)), FEATURES), "ips_cells")
    return policy_value(cells, table_policy(cells, FEATURES), FEATURES)


def holdout_evaluation(log: DataFrame, holidays: DataFrame, split_date: _dt.date) -> DataFrame:
    """Train on rows before ``split_date``; evaluate on the rest with fresh propensities."""
    rows = add_calendar_features(usable_rows(log), holidays)
    before = F.col("date") < F.lit(split_date)
    train = cut_lineage(ips_cells(_parsed(placed_cells(rows.where(before))), FEATURES), "ips_cells")
    held = cut_lineage(ips_cells(_parsed(placed_cells(rows.where(~before))), FEATURES), "ips_cells")
    value = policy_value(held, table_policy(train, FEATURES), FEATURES)
    n_train = train.agg(F.sum("n").alias("train_rows"))
    value = value.withColumn("_k", F.lit(0))
    # Both sides are single-row aggregates.
    out = value.join(F.broadcast(n_train.withColumn("_k", F.lit(0))), "_k")
    return out.select(
        "train_rows",
        F.col("rows").alias("eval_rows"),
        "logged_cost",
        "matched_rows",
        "policy_cost",
    )
