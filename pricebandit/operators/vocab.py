"""Vocabularies: floor prices to action ids and feature values to codes.

Action ids number the distinct logged prices 0..K-1 in ascending numeric order
(doubles that differ in any bit are different prices).  Feature codes number each
feature's distinct values from 0 in code-point order.  Both are fitted with a
distributed aggregation, and the numbering is range-partitioned, so neither the
log nor a large vocabulary passes through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebandit.functions.adunit import add_placement
from pricebandit.functions.calendar import add_calendar_features
from pricebandit.functions.reward import is_usable, usable_rows
from pricebandit.operators.keys import number_rows

CODED_FEATURES = ["page_type", "ad_position", "is_holiday", "is_weekend"]


def fit_action_vocabulary(rows: DataFrame, price_col: str = "upr") -> DataFrame:
    """``(upr, action_id, rows)`` over the given rows (usable rows, repeats counted)."""
    counted = rows.groupBy(F.col(price_col).alias("upr")).agg(F.count(F.lit(1)).alias("rows"))
    return number_rows(counted, ["upr"], "action_id").select("upr", "action_id", "rows")


def action_count(log: DataFrame) -> DataFrame:
    """K (distinct prices among usable rows), usable rows and all rows, in one pass."""
    usable = is_usable()
    return log.agg(
        F.count_distinct(F.when(usable, F.col("upr"))).alias("k"),
        F.count_if(usable).alias("usable_rows"),
        F.count(F.lit(1)).alias("all_rows"),
    )


def encode_actions(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Attach ``action_id`` to rows by their price; every fitted price has an id."""
    return rows.join(vocab.select("upr", "action_id"), on="upr", how="inner")


def decode_actions(action_ids: DataFrame, vocab: DataFrame, strict: bool = True) -> DataFrame:
    """Attach ``upr`` to action ids; an id outside the vocabulary raises when strict."""
    out = action_ids.join(
        vocab.select(F.col("action_id").alias("_aid"), F.col("upr")),
        action_ids["action_id"] == F.col("_aid"),
        "left",
    )
    if strict:
        out = out.withColumn(
            "upr",
            F.when(
                F.col("_aid").isNull() & F.col("action_id").isNotNull(),
                F.raise_error(F.concat(F.lit("unknown action id "), F.col("action_id").cast("string"))),
            ).otherwise(F.col("upr")),
        )
    return out.drop("_aid")


def fit_feature_vocabulary(rows: DataFrame, features: list[str] | None = None) -> DataFrame:
    """``(feature, value, code)``: per feature, distinct values numbered from 0."""
    features = features or CODED_FEATURES
    stacked = rows.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])
        ).alias("fv")
    ).select("fv.feature", "fv.value")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    return number_rows(distinct, ["value"], "code", group_cols=["feature"]).select("feature", "value", "code")


def training_feature_rows(log: DataFrame, holidays: DataFrame) -> DataFrame:
    """Usable rows with calendar and placement features; placement must parse."""
    rows = add_placement(add_calendar_features(usable_rows(log), holidays))
    return rows.where(F.col("page_type").isNotNull() & F.col("ad_position").isNotNull())


def encode_features(
    df: DataFrame, codes: DataFrame, features: list[str] | None = None, on_unseen: str = "null"
) -> DataFrame:
    """Add ``<feature>_code`` for each feature from a saved vocabulary.

    Matching is exact (case and spaces count).  With ``on_unseen='null'`` a value
    the vocabulary does not know, or a null value, gets a null code and the row is
    kept; with ``on_unseen='error'`` such a row stops the job with the feature and
    value named.  The vocabulary is a small dimension table; Spark sizes the join
    from its statistics.
    """
    if on_unseen not in ("null", "error"):
        raise ValueError("on_unseen must be 'null' or 'error'")
    features = features or CODED_FEATURES
    out = df
    for f in features:
        vocab = codes.where(F.col("feature") == f).select(
            F.col("value").alias(f"_v_{f}"), F.col("code").alias(f"{f}_code")
        )
        out = out.join(vocab, out[f].cast("string") == F.col(f"_v_{f}"), "left").drop(f"_v_{f}")
        if on_unseen == "error":
            out = out.withColumn(
                f"{f}_code",
                F.when(
                    F.col(f"{f}_code").isNull(),
                    F.raise_error(F.concat(F.lit(f"unseen {f} value: "), F.coalesce(F.col(f).cast("string"), F.lit("null")))),
                ).otherwise(F.col(f"{f}_code")),
            )
    return out


def unseen_values(rows: DataFrame, codes: DataFrame, source: str, features: list[str] | None = None) -> DataFrame:
    """Feature values absent from ``codes``, with the rows and ad units carrying them."""
    features = features or CODED_FEATURES
    stacked = rows.select(
        "adunit",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])
        ).alias("fv"),
    ).select("adunit", "fv.feature", "fv.value")
    known = codes.select("feature", F.col("value").alias("_known")).distinct()
    missing = stacked.join(
        known, (stacked["feature"] == known["feature"]) & (stacked["value"] == known["_known"]), "left_anti"
    )
    per_adunit = missing.groupBy("feature", "value", "adunit").agg(F.count(F.lit(1)).alias("_rows"))
    return per_adunit.groupBy("feature", "value").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("adunits")
    ).select(F.lit(source).alias("source"), "feature", "value", "rows", "adunits")
