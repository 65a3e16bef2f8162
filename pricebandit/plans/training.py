"""Training jobs: the first training run and periodic retraining.

Both aggregate the log once into context cells, then derive every model part
from the cells: propensities, the action and feature vocabularies, the table
policy and the linear policy.  The cells are materialised in the shared folder
because five outputs read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebandit.functions.adunit import add_placement
from pricebandit.functions.calendar import add_calendar_features
from pricebandit.functions.reward import TRAINING_COLUMNS, distinct_observations, usable_rows
from pricebandit.operators.context import CONTEXT_COLS, context_cells
from pricebandit.operators.policy import FEATURES, cell_totals, choose_prices, fit_ridge, ips_cells, table_policy
from pricebandit.operators.vocab import encode_features, fit_feature_vocabulary
from pricebandit.operators.keys import join_null_safe, number_rows
from pricebandit.session import cut_lineage
from pricebandit.sources.csv_files import load_feedback_csv_files
from pricebandit.sources.csv_lines import OUTPUT_COLUMNS
from pricebandit.sources.model_store import load_model, save_model

CODED_FEATURES = ["day", "hour", "is_holiday_code", "is_weekend_code", "page_type_code", "ad_position_code"]


@dataclass
class TrainingRun:
    choices: DataFrame
    version: str
    model: dict


def placed_cells(rows: DataFrame) -> DataFrame:
    """Context cells with the placement of each ad unit."""
    return add_placement(context_cells(rows))


def _parsed(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("page_type").isNotNull() & F.col("ad_position").isNotNull())


def initial_training(spark: SparkSession, log: DataFrame, holidays: DataFrame, model_root: str) -> TrainingRun:
    """Fit both vocabularies and both policies on the whole log; save one model.

    Returns, per distinct feature combination of the training rows, the price the
    saved policy chooses and its action id.
    """
    rows = add_calendar_features(usable_rows(log), holidays)
    cells = cut_lineage(placed_cells(rows))
    train = _parsed(cells)
    action_vocab = fit_action_vocabulary_from_cells(cells)
    feature_vocab = fit_feature_vocabulary(train.select(*["page_type", "ad_position", "is_holiday", "is_weekend"]))
    ips = ips_cells(train, FEATURES)
    version = save_model(
        spark,
        model_root,
        action_vocabulary=action_vocab,
        feature_vocabulary=feature_vocab,
        policy=table_policy(ips, FEATURES),
        coefficients=fit_ridge(ips, FEATURES),
    )
    model = load_model(spark, model_root, version)
    combos = train.select(*FEATURES).distinct()
    chosen = choose_prices(combos, model["policy"], FEATURES)
    out = chosen.join(model["action_vocabulary"].select("upr", "action_id"), "upr", "left")
    return TrainingRun(out.select(*FEATURES, "action_id", "upr"), version, model)


def fit_action_vocabulary_from_cells(cells: DataFrame) -> DataFrame:
    """Action vocabulary from cells: rows per price are the summed cell counts."""
    per_price = cells.groupBy("upr").agg(F.sum("n_price").alias("rows"))
    return number_rows(per_price, ["upr"], "action_id").select("upr", "action_id", "rows")


def coded_cells(log: DataFrame, holidays: DataFrame, codes: DataFrame) -> DataFrame:
    """Cells of distinct usable rows whose placement parses, coded with saved codes.

    Propensities are counted over the distinct rows.  A value the codes do not
    know gets a null code and stays.
    """
    rows = add_calendar_features(usable_rows(distinct_observations(log, TRAINING_COLUMNS)), holidays)
    cells = _parsed(placed_cells(rows))
    return encode_features(cells, codes)


def prepare_training_set(log: DataFrame, holidays: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per distinct usable log row: coded features, action, cost, propensity."""
    rows = add_calendar_features(usable_rows(distinct_observations(log, TRAINING_COLUMNS)), holidays)
    cells = coded_cells(log, holidays, codes)
    vocab = fit_action_vocabulary_from_cells(cells)
    keyed = cells.select(
        *CONTEXT_COLS, "upr", "n_price", "n_context",
        "is_holiday_code", "is_weekend_code", "page_type_code", "ad_position_code",
    )
    out = rows.join(keyed, on=[*CONTEXT_COLS, "upr"], how="inner").join(
        vocab.select("upr", "action_id"), "upr", "inner"
    )
    return out.select(
        "log_id", "adunit", "day", "hour",
        "is_holiday_code", "is_weekend_code", "page_type_code", "ad_position_code",
        "upr", "action_id", "cost",
        (F.col("n_price") / F.col("n_context")).alias("action_probability"),
        "cost_e4", "n_price", "n_context",
    )


def training_example_lines(training_set: DataFrame) -> DataFrame:
    """``action:cost:probability | day hour holiday weekend page_type position``.

    Rows with a null code are not exported.  The cost has exactly four decimals;
    the probability is rounded half away from zero to six, never in exponent form.
    """
    coded = training_set.where(
        F.col("is_holiday_code").isNotNull() & F.col("is_weekend_code").isNotNull()
        & F.col("page_type_code").isNotNull() & F.col("ad_position_code").isNotNull()
    )
    cost = (F.col("cost_e4").cast("decimal(20,0)") / F.lit(10000)).cast("decimal(24,4)").cast("string")
    prob = F.round(
        F.col("n_price").cast("decimal(20,0)") / F.col("n_context").cast("decimal(20,0)"), 6
    ).cast("decimal(12,6)").cast("string")
    feats = F.concat_ws(
        " ", *[F.col(c).cast("string") for c in ["day", "hour", "is_holiday_code", "is_weekend_code", "page_type_code", "ad_position_code"]]
    )
    line = F.concat(F.col("action_id").cast("string"), F.lit(":"), cost, F.lit(":"), prob, F.lit(" | "), feats)
    return coded.select("log_id", line.alias("line"))


def save_table_model(spark: SparkSession, cells: DataFrame, model_root: str, linear: bool = False, keep_cells: bool = False) -> tuple[str, DataFrame]:
    """Fit both vocabularies and the table policy on context cells with placements; publish them.

    With ``linear=True`` the linear policy's coefficients are fitted and saved too, with
    ``keep_cells=True`` the cells, from which rows can be withdrawn later.  Returns the version and the price cells per feature combination.
    """
    train = _parsed(cells)
    ips = ips_cells(train, FEATURES)
    parts = dict(
        action_vocabulary=fit_action_vocabulary_from_cells(cells),
        feature_vocabulary=fit_feature_vocabulary(train),
        policy=table_policy(ips, FEATURES),
    )
    if linear:
        parts["coefficients"] = fit_ridge(ips, FEATURES)
    if keep_cells:
        parts["context_cells"] = cells
    return save_model(spark, model_root, **parts), ips


def retrain_from_exports(spark: SparkSession, path: str, holidays: DataFrame, model_root: str, out_dir: str) -> DataFrame:
    """Train on a folder of CSV exports and publish the model.

    Lines are typed by their file's header names, and bad ones are set aside below
    ``out_dir``.  Exports carry no ids, so equal observations count once, also across
    files.  Returns the policy with ``rows``, the training rows of each combination at
    any price; the all-null row is the fallback.
    """
    accepted, _ = load_feedback_csv_files(spark, path, out_dir)
    observations = spark.read.parquet(accepted).select(*OUTPUT_COLUMNS).distinct()
    cells = cut_lineage(placed_cells(add_calendar_features(usable_rows(observations), holidays)), "export_cells")
    version, ips = save_table_model(spark, cells, model_root)
    policy = load_model(spark, model_root, version)["policy"]
    return join_null_safe(policy, cell_totals(ips), FEATURES).select(*FEATURES, "upr", "est_cost", "rows")


def retrain(
    spark: SparkSession, log: DataFrame, holidays: DataFrame, codes: DataFrame, model_root: str, linear: bool = True
) -> tuple[TrainingRun, DataFrame]:
    """Refit the action vocabulary and the policies on the deduplicated log.

    The saved feature codes are kept unchanged.  Returns the run (choices per
    distinct coded combination) and the report of values the codes do not know.
    With ``linear=False`` only the table policy is fitted.
    """
    cells = cut_lineage(coded_cells(log, holidays, codes))
    unseen = _unseen_from_cells(cells)
    action_vocab = fit_action_vocabulary_from_cells(cells)
    ips = ips_cells(cells, CODED_FEATURES)
    version = save_model(
        spark,
        model_root,
        action_vocabulary=action_vocab,
        feature_vocabulary=codes,
        policy=table_policy(ips, CODED_FEATURES),
        **({"coefficients": fit_ridge(ips, CODED_FEATURES)} if linear else {}),
    )
    # The values the saved codes do not know, published beside the model version.
    unseen.write.mode("errorifexists").parquet(f"{model_root}/unseen_values/{version}")
    model = load_model(spark, model_root, version)
    combos = cells.select(*CODED_FEATURES).distinct()
    chosen = choose_prices(combos, model["policy"], CODED_FEATURES)
    out = chosen.join(model["action_vocabulary"].select("upr", "action_id"), "upr", "left")
    return TrainingRun(out.select(*CODED_FEATURES, "action_id", "upr"), version, model), unseen


def _unseen_from_cells(cells: DataFrame) -> DataFrame:
    """Feature values without a code, with the rows carrying them."""
    feats = ["page_type", "ad_position", "is_holiday", "is_weekend"]
    stacked = cells.select(
        "adunit", "n_price",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), F.col(f"{f}_code").alias("code"))
            for f in feats
        ])).alias("fv"),
    ).where(F.col("fv.code").isNull())
    return stacked.groupBy(F.col("fv.feature").alias("feature"), F.col("fv.value").alias("value")).agg(
        F.sum("n_price").alias("rows"), F.count_distinct("adunit").alias("adunits")
    )
