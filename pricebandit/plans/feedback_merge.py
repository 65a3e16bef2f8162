"""Merge a new feedback batch into the stored history, upserting by ``log_id``.

History and merged results are versioned tables: the merge writes a new version
and publishes it only when complete, so a failed merge leaves the history as it
was.  Re-deliveries never duplicate a row: both sides are reduced to one row per
``log_id`` (copies of an id are identical) and joined on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebandit.sources.versioned import read_part, write_version

LOG_COLUMNS = ["log_id", "date", "day", "hour", "adunit", "upr", "yield", "fill_rate", "loaded_at"]


def store_history(spark: SparkSession, root: str, history: DataFrame) -> str:
    # Copies of an id are identical in every column: a keys-only distinct keeps one.
    rows = history.select(*LOG_COLUMNS).distinct().withColumn("merge_action", F.lit("history"))
    return write_version(spark, root, {"feedback": rows.repartition("log_id")})


def upsert(spark: SparkSession, root: str, batch: DataFrame) -> str:
    """Upsert ``batch`` into the latest history version; publish the result."""
    current = read_part(spark, root, "feedback").select(*LOG_COLUMNS, F.lit(True).alias("_old"))
    new = batch.select(*LOG_COLUMNS).distinct().withColumn("_new", F.lit(True))
    joined = current.alias("h").join(new.alias("b"), "log_id", "full_outer")
    values = [F.when(F.col("b._new"), F.col(f"b.{c}")).otherwise(F.col(f"h.{c}")).alias(c) for c in LOG_COLUMNS[1:]]
    action = (
        F.when(F.col("h._old") & F.col("b._new"), "updated")
        .when(F.col("b._new"), "inserted")
        .otherwise(F.lit("history"))
    )
    merged = joined.select("log_id", *values, action.alias("merge_action"))
    return write_version(spark, root, {"feedback": merged})


def merge_feedback(spark: SparkSession, root: str, history: DataFrame, batch: DataFrame) -> DataFrame:
    store_history(spark, root, history)
    upsert(spark, root, batch)
    return read_part(spark, root, "feedback")
