"""Replace the serving model only by one that does better on the newest traffic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebandit.functions.calendar import add_calendar_features
from pricebandit.functions.reward import TRAINING_COLUMNS, distinct_observations, usable_rows
from pricebandit.operators.policy import FEATURES, ips_cells, policy_value
from pricebandit.plans.training import _parsed, placed_cells, save_table_model
from pricebandit.session import cut_lineage
from pricebandit.sources.model_store import load_model, serve_model, serving_version

#: A candidate must cost less by more than this.
MIN_GAIN = 1e-9


def training_cells(log: DataFrame, holidays: DataFrame) -> DataFrame:
    """Context cells with placements of the log's distinct usable rows, written down."""
    rows = add_calendar_features(usable_rows(distinct_observations(log, TRAINING_COLUMNS)), holidays)
    return cut_lineage(placed_cells(rows), "training_cells")


def try_model(spark: SparkSession, model_root: str, version: str, trial: DataFrame) -> dict:
    """The value of a saved model's policy on ``trial``, the price cells of traffic it hasn't seen."""
    return policy_value(trial, load_model(spark, model_root, version)["policy"]).first().asDict()


def serve_if_better(spark: SparkSession, model_root: str, candidate: str, trial: DataFrame) -> dict[str, dict]:
    """Try the serving model and the saved version ``candidate``; serve the candidate if it wins.

    A model that matches no trial row has no cost and loses to any that has one.  If the
    trial fails, the serving model stays.  Returns the results by version.
    """
    current = serving_version(spark, model_root)
    tried = {version: try_model(spark, model_root, version, trial) for version in (current, candidate)}
    old, new = tried[current]["policy_cost"], tried[candidate]["policy_cost"]
    if new is not None and (old is None or new < old - MIN_GAIN):
        serve_model(spark, model_root, candidate)
    return tried


def publish_if_better(
    spark: SparkSession, log: DataFrame, holidays: DataFrame, model_root: str, current_until: _dt.date, candidate_until: _dt.date
) -> DataFrame:
    """Serve a model of the rows before ``current_until``, then try one of all before ``candidate_until``.

    The trial is the traffic from then on, with propensities of its own.  Returns a row
    for each model: model, train_rows, matched_rows, policy_cost and serving.
    """
    until = lambda day: training_cells(log.where(F.col("date") < F.lit(day)), holidays)
    trial = cut_lineage(ips_cells(_parsed(training_cells(log.where(F.col("date") >= F.lit(candidate_until)), holidays))), "trial_cells")
    versions, train_rows = {}, {}
    for name, day in (("current", current_until), ("candidate", candidate_until)):
        cells = until(day)
        versions[name], _ = save_table_model(spark, cells, model_root)
        train_rows[name] = _parsed(cells).agg(F.coalesce(F.sum("n_price"), F.lit(0))).first()[0]
        if name == "current":
            serve_model(spark, model_root, versions[name])
    tried = serve_if_better(spark, model_root, versions["candidate"], trial)
    serving = serving_version(spark, model_root)
    rows = [(name, train_rows[name], tried[v]["matched_rows"], tried[v]["policy_cost"], v == serving) for name, v in versions.items()]
    return spark.createDataFrame(rows, "model string, train_rows bigint, matched_rows bigint, policy_cost double, serving boolean")
