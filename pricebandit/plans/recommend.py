"""Recommendation: price the coming period and publish the schedule.

The policy is the table policy fitted on the deduplicated log (fallback for
unseen feature combinations), saved as a model version and loaded back, so that
recommendation always scores with a complete published model.  Between trainings,
``recommend_from_model`` prices with a model that is already published.  The schedule
file is named after the first and last context date and written into the
caller's output folder; the run summary reports the path actually written.
Failures raise; nothing is swallowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebandit.functions.calendar import add_calendar_features
from pricebandit.functions.reward import TRAINING_COLUMNS, distinct_observations, usable_rows
from pricebandit.operators.keys import join_null_safe
from pricebandit.operators.policy import FEATURES, cell_totals, choose_prices, look_up, score_linear, table_policy
from pricebandit.operators.schedule import collate_schedule, contexts_to_price, dedupe_slots, schedule_json
from pricebandit.operators.vocab import encode_features
from pricebandit.plans.training import CODED_FEATURES, placed_cells, save_table_model
from pricebandit.session import cut_lineage
from pricebandit.sources.model_store import load_model


@dataclass
class Recommendation:
    priced: DataFrame
    slots: DataFrame
    schedule: DataFrame
    summary: DataFrame
    destination: str


def fit_recommendation_model(
    spark: SparkSession, log: DataFrame, holidays: DataFrame, model_root: str, linear: bool = False
) -> str:
    """Fit vocabularies and the table policy on the deduplicated log; publish them.

    With ``linear=True`` the linear policy's coefficients are fitted and saved too.
    """
    rows = add_calendar_features(usable_rows(distinct_observations(log, TRAINING_COLUMNS)), holidays)
    return save_table_model(spark, cut_lineage(placed_cells(rows)), model_root, linear)[0]


def price_contexts(
    contexts: DataFrame,
    holidays: DataFrame,
    policy: DataFrame,
    coefficients: DataFrame | None = None,
    codes: DataFrame | None = None,
) -> DataFrame:
    """Distinct complete contexts with the policy's price.

    A feature combination the table policy has seen gets its choice.  An unseen
    one gets the fallback price, or, when ``coefficients`` are given, the linear
    policy's choice for exactly that combination.  A retrained policy is keyed on
    feature codes; it needs the ``codes`` that were published with it.
    """
    featured, features = contexts_to_price(contexts, holidays), FEATURES
    if set(CODED_FEATURES) <= set(policy.columns):
        if codes is None:
            raise ValueError("this policy is keyed on feature codes; pass the model's feature vocabulary")
        featured, features = encode_features(featured, codes), CODED_FEATURES
    if coefficients is None:
        return choose_prices(featured, policy, features)
    seen = policy.where(F.col("day").isNotNull()).select(*features, F.lit(True).alias("_seen"))
    marked = join_null_safe(featured, seen, features, "left")
    known = choose_prices(marked.where(F.col("_seen")).drop("_seen"), policy, features)
    unknown = score_linear(marked.where(F.col("_seen").isNull()).drop("_seen"), coefficients, features)
    return known.unionByName(unknown.drop("predicted_cost"))


def price_with_model(spark: SparkSession, contexts: DataFrame, holidays: DataFrame, model_root: str, version: str | None = None) -> DataFrame:
    """Price distinct complete contexts with a retrained model; the log is not read.

    The contexts are coded with the model's own feature codes.  Adds ``upr``, its
    ``action_id`` in the model's vocabulary, and ``from_fallback``, true where training
    had no such combination.  ``version`` defaults to the latest complete one; without
    any the job fails.
    """
    model = load_model(spark, model_root, version)
    coded = scoring_set(contexts, holidays, model["feature_vocabulary"])
    priced = look_up(coded, model["policy"], ["upr"], CODED_FEATURES, "from_fallback")
    return priced.join(model["action_vocabulary"].select("upr", "action_id"), "upr", "left")


def forecast_reward(contexts: DataFrame, holidays: DataFrame, cells: DataFrame) -> DataFrame:
    """What each ad unit should earn over ``contexts`` at the policy's prices, and at prices as before.

    ``cells`` are the price cells of the training rows.  The expected reward of a context
    is its combination's estimate at the chosen price, the usual one the plain mean at all
    logged prices.  Unseen combinations take both from the fallback.
    """
    policy = join_null_safe(table_policy(cells), cell_totals(cells), FEATURES)
    priced = look_up(contexts_to_price(contexts, holidays), policy, ["est_cost", "mean_cost"], FEATURES, "from_fallback")
    return priced.groupBy("adunit").agg(
        F.count(F.lit(1)).alias("contexts"),
        F.count_if("from_fallback").alias("fallback_contexts"),
        (-F.sum("est_cost")).alias("expected_reward"),
        (-F.sum("mean_cost")).alias("usual_reward"),
    )


def scoring_set(contexts: DataFrame, holidays: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct complete contexts with values and codes of the four coded features."""
    return encode_features(contexts_to_price(contexts, holidays), codes)


def scoring_example_lines(coded: DataFrame) -> DataFrame:
    """``| day hour holiday weekend page_type position`` for fully coded contexts."""
    codes = ["is_holiday_code", "is_weekend_code", "page_type_code", "ad_position_code"]
    ok = coded
    for c in codes:
        ok = ok.where(F.col(c).isNotNull())
    feats = F.concat_ws(" ", *[F.col(c).cast("string") for c in ["day", "hour", *codes]])
    return ok.select("date", "adunit", "hour", F.concat(F.lit("| "), feats).alias("line"))


def recommend(
    spark: SparkSession,
    log: DataFrame,
    holidays: DataFrame,
    contexts: DataFrame,
    model_root: str,
    out_dir: str,
    unseen: str = "fallback",
) -> Recommendation:
    """Fit and publish the model, score the contexts with it and publish the schedule.

    ``unseen`` decides how feature combinations the log never showed are priced:
    ``'fallback'`` (one price for all of them) or ``'linear'`` (the linear policy).
    """
    _check_unseen(unseen)
    version = fit_recommendation_model(spark, log, holidays, model_root, linear=unseen == "linear")
    return recommend_from_model(spark, holidays, contexts, model_root, out_dir, version, unseen)


def _check_unseen(unseen: str) -> None:
    if unseen not in ("fallback", "linear"):
        raise ValueError("unseen must be 'fallback' or 'linear'")


def recommend_from_model(
    spark: SparkSession,
    holidays: DataFrame,
    contexts: DataFrame,
    model_root: str,
    out_dir: str,
    version: str | None = None,
    unseen: str = "fallback",
) -> Recommendation:
    """Price the contexts with a published model and publish the schedule; the log is not read.

    ``version`` defaults to the latest.  Models of first training, retraining and
    ``fit_recommendation_model`` all serve; ``unseen='linear'`` needs one that was
    saved with coefficients.
    """
    _check_unseen(unseen)
    model = load_model(spark, model_root, version)
    if unseen == "linear" and "coefficients" not in model:
        raise ValueError("this model was published without a linear policy")
    coefficients = model["coefficients"] if unseen == "linear" else None
    # Both are read again by the run summary; cached, and recomputed from their
    # short lineage if an executor holding blocks is lost.
    priced = price_contexts(contexts, holidays, model["policy"], coefficients, model["feature_vocabulary"]).persist()
    slots = dedupe_slots(priced)
    schedule = collate_schedule(slots).persist()
    period = contexts.agg(F.min("date").alias("start_date"), F.max("date").alias("end_date")).first()
    start, end = period["start_date"], period["end_date"]
    destination = f"{out_dir.rstrip('/')}/floor_prices_{start}_{end}.json"
    schedule_json(schedule).write.mode("errorifexists").text(destination)
    summary = run_summary(contexts, priced, schedule, destination)
    summary_path = f"{out_dir.rstrip('/')}/run_summary_{start}_{end}.json"
    summary.write.mode("errorifexists").json(summary_path)
    # Outputs are published; release the cache.  The returned frames recompute
    # from the published model if read again, and the summary is read back.
    schedule.unpersist()
    priced.unpersist()
    summary = spark.read.schema(summary.schema).json(summary_path)
    return Recommendation(priced, slots, schedule, summary, destination)


def write_schedule_records(schedule: DataFrame, path: str) -> str:
    """Write the schedule as JSON lines, one record per ad unit, by many tasks.

    This form grows with the number of ad units without ever gathering them in
    one task; the single JSON object is the import format of the ad server.
    """
    schedule.select("adunit", "collated_uprs").write.mode("errorifexists").json(path)
    return path


def run_summary(contexts: DataFrame, priced: DataFrame, schedule: DataFrame, destination: str) -> DataFrame:
    """One row: the period covered, contexts priced, ad units, status and path."""
    period = contexts.agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.lit(None).cast("bigint").alias("contexts"), F.lit(None).cast("bigint").alias("adunits"),
    )
    n_ctx = priced.agg(
        F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.count(F.lit(1)).alias("contexts"), F.lit(None).cast("bigint").alias("adunits"),
    )
    n_units = schedule.agg(
        F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.lit(None).cast("bigint").alias("contexts"), F.count(F.lit(1)).alias("adunits"),
    )
    both = period.unionByName(n_ctx).unionByName(n_units).agg(
        *[F.max(c).alias(c) for c in ["start_date", "end_date", "contexts", "adunits"]]
    )
    return both.select(
        "start_date", "end_date", "contexts", "adunits",
        F.lit("ok").alias("status"), F.lit(destination).alias("destination"),
    )
