"""Take rows that proved faulty back out of a published pricing model.

Counts and cost sums of context cells are exact integers, so the cells of the faulty rows
can be subtracted from those that the model keeps.  What is left equals the cells of all
other rows, and so does the model fitted on it; the log is never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebandit.operators.context import CONTEXT_COLS
from pricebandit.operators.keys import join_null_safe
from pricebandit.operators.policy import FEATURES
from pricebandit.plans.training import _parsed, save_table_model
from pricebandit.session import cut_lineage
from pricebandit.sources.model_store import load_model

_CELL = [*CONTEXT_COLS, "page_type", "ad_position", "upr"]


def subtract_cells(cells: DataFrame, faulty: DataFrame) -> DataFrame:
    """Context cells without the rows behind ``faulty``; an error if ``cells`` don't hold them all."""
    measures = ["n_price", "sum_cost_e4"]
    taken = faulty.select(*_CELL, *[(-F.col(c)).alias(c) for c in measures])
    left = cells.select(*_CELL, *measures).unionByName(taken).groupBy(*_CELL).agg(*[F.sum(c).alias(c) for c in measures])
    unknown = F.raise_error(F.lit("the model was not fitted on all of the rows to withdraw")).cast("bigint")
    left = left.withColumn("n_price", F.when(F.col("n_price") >= 0, F.col("n_price")).otherwise(unknown)).where("n_price != 0")
    return left.withColumn("n_context", F.sum("n_price").over(Window.partitionBy(*CONTEXT_COLS)))


def withdraw_rows(spark: SparkSession, model_root: str, version: str, faulty: DataFrame) -> str:
    """Publish ``version`` without the rows behind the context cells ``faulty``; returns the new version.

    The earlier version stays loadable, and the new one can be corrected again.
    """
    cells = cut_lineage(subtract_cells(load_model(spark, model_root, version)["context_cells"], faulty), "corrected_cells")
    return save_table_model(spark, cells, model_root, keep_cells=True)[0]


def withdrawal_report(spark: SparkSession, model_root: str, before: str, after: str, faulty: DataFrame) -> DataFrame:
    """Per feature combination of version ``before``, the rows withdrawn and its price in both versions.

    The row with null features is the fallback and counts all withdrawn rows.  ``upr_after``
    is null for a combination without any row left.
    """
    rows = F.coalesce(F.sum("n_price"), F.lit(0)).cast("bigint").alias("rows_withdrawn")
    taken = _parsed(faulty)
    none = [F.lit(None).cast(taken.schema[f].dataType).alias(f) for f in FEATURES]
    withdrawn = taken.groupBy(*FEATURES).agg(rows).unionByName(taken.agg(rows).select(*none, "rows_withdrawn"))
    prices = lambda version, name: load_model(spark, model_root, version)["policy"].select(*FEATURES, F.col("upr").alias(name))
    out = join_null_safe(prices(before, "upr_before"), prices(after, "upr_after"), FEATURES, "left")
    out = join_null_safe(out, withdrawn, FEATURES, "left")
    return out.select(*FEATURES, F.coalesce("rows_withdrawn", F.lit(0)).cast("bigint").alias("rows_withdrawn"), "upr_before", "upr_after")
